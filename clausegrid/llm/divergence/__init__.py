"""Vocabulary divergence metrics for the sources in a corpus."""
