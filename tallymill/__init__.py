"""Batch and streaming Spark jobs over text, crawl files, XML dumps, cell tables and message topics."""

__version__ = "0.1.0"
