"""End-to-end batch jobs over a folder of input tables."""
