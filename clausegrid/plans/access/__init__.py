"""Access control and per-user resource listings."""
