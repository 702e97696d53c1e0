"""Document scoring with language models trained on the corpus."""
