"""Operators for reviews: document-by-question grids whose cells hold answers with risk flags and citations."""
