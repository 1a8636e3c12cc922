"""Batch job entry points. Each takes input and output paths, writes its results and raises on failure."""
