"""Streaming entry points. Each takes source, target and checkpoint locations and resumes from its checkpoint."""
