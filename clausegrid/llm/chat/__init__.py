"""Render conversations as training text that round-trips to the original turns."""
