"""Plans for drafting Word documents with numbered clauses."""
