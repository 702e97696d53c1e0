"""Operators for ingesting, copying, renaming, reading and searching documents and their versions."""
