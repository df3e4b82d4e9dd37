"""streaming of the tidemark pipeline."""
