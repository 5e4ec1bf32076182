"""Typed access to the normalized source tables."""

from anlage.sources.catalog import Sources, load_sources
from anlage.sources.schemas import SCHEMAS, SOURCE_TABLES

__all__ = ["SCHEMAS", "SOURCE_TABLES", "Sources", "load_sources"]
