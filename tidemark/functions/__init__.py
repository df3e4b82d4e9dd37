"""functions of the tidemark pipeline."""
