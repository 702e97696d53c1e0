"""Toxicity detection with a string-kernel support vector machine."""
