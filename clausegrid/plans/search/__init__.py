"""Text and name search."""
