"""License detection based on the digest of the canonicalized text."""
