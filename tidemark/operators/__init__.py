"""operators of the tidemark pipeline."""
