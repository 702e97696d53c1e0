"""Tracked changes in Word files: anchoring edits, writing them as revisions, and accepting or rejecting them."""
