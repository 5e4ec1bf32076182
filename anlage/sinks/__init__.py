"""Writing results: versioned Parquet tables and delimited exports."""

from anlage.sinks.tables import VersionedTable

__all__ = ["VersionedTable"]
