"""sources of the tidemark pipeline."""
