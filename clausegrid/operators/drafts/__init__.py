"""Drafting: turning titles and section lists into numbered Word documents."""
