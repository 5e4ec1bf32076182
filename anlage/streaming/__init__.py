"""Structured Streaming jobs over the assay change feed."""
