"""Builders for small test inputs."""
