"""Readers and writers for tables, stored files, database dumps, CSV sheets and Word packages."""
