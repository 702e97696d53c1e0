"""Domain-independent operators for keyed merges, parsing, skew handling and graphs."""
