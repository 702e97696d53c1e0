"""Maintenance of projects, folders, templates and profiles."""
