"""Typed snapshot of the raw source files.

Each file is checked against its declared schema (names and types, in
order); a mismatch fails that table's load, and the job after the
others have loaded. Rows whose first column (the
table's key) is NULL go to a quarantine folder; the rest are published as
the table's new snapshot version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anlage.sinks.tables import VersionedTable
from anlage.sources.catalog import SchemaMismatch, check_schema, table_path
from anlage.sources.schemas import SCHEMAS


def snapshot_sources(
    spark: SparkSession, root: str, snapshot_root: str, tables: list[str] | None = None
) -> DataFrame:
    """Load each table into ``snapshot_root``; return per-table row counts."""
    counts, failed = [], []
    for name in tables or list(SCHEMAS):
        try:
            check_schema(spark, root, name)
        except SchemaMismatch as problem:
            failed.append(str(problem))
            continue
        declared = SCHEMAS[name]
        df = spark.read.schema(declared).parquet(table_path(root, name))
        key = declared.fields[0].name
        read, kept = df.agg(F.count(F.lit(1)), F.count(key)).first()
        VersionedTable(spark, f"{snapshot_root}/{name}", declared).publish(
            df.where(F.col(key).isNotNull()), allow_empty=True
        )
        if read > kept:
            df.where(F.col(key).isNull()).write.parquet(f"{snapshot_root}/_quarantine/{name}/{uuid.uuid4().hex}")
        counts.append((name, int(read), int(kept), int(read - kept)))
    if failed:
        raise SchemaMismatch("; ".join(failed))
    return spark.createDataFrame(
        counts, "table_name STRING, rows_read BIGINT, rows_kept BIGINT, rows_rejected BIGINT"
    )


def source_snapshot_sql(tables: list[str]) -> str:
    """Per-table counts as SQL over the source views."""
    parts = []
    for name in tables:
        key = SCHEMAS[name].fields[0].name
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS rows_read, count({key}) AS rows_kept, "
            f"count(*) - count({key}) AS rows_rejected FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


SOURCE_SNAPSHOT_LOAD_SQL = source_snapshot_sql(list(SCHEMAS))
