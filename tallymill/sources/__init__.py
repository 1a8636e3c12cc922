"""Readers for raw input, and the parsers that turn it into records."""
