"""Structured Streaming over the service's logs and incoming documents."""
