"""Document quality scoring with heuristic rules and a trained classifier."""
