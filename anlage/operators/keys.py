"""Gap-free surrogate keys over a total order, without a single-task sort.

The rows are first written once to a scratch table in the session's shared
checkpoint folder, so the plan above them runs once (the range sampler and
the shuffle both read the table) and its lineage is cut. That table is
range-partitioned on the complete (unique) ordering: a hot bucket, assay or
sample spreads over many tasks like any other key range. Each partition is
sorted and rows take their position within it. The positioned rows are
written too, so the per-partition counts and the keyed rows read one frozen
partitioning; a prefix sum over the counts turns positions into keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anlage.session import scratch_path

_PART = "_key_part"
_POS = "_key_pos"


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh scratch table under the checkpoint folder and
    read it back: the lineage is cut and the plan above runs once."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dense_keys(
    df: DataFrame,
    order: list[Column | str],
    key: str = "_expression_key",
    start: int | Column = 1,
    partitions: int | None = None,
    stage_input: bool = True,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order (unique per row) for the keys to be
    reproducible. ``start`` may be a scalar column, e.g. the highest kept
    key plus one. ``partitions`` defaults to the session's shuffle width;
    the prefix sum runs over that many count rows, the only data that meets
    in one task. Pass ``stage_input=False`` when ``df`` is already a cheap
    read of stored rows.
    """
    spark = df.sparkSession
    width = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = stage_table(df, "dense-keys") if stage_input else df
    pid = F.spark_partition_id().cast("long")
    positioned = stage_table(
        staged.repartitionByRange(width, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, pid)
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(pid, 33)),
        "dense-keys-positioned",
    )
    counts = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias("_key_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("_key_rows").over(before), F.lit(0)).alias("_key_offset")
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        positioned.join(F.broadcast(offsets), _PART)
        .withColumn(key, (F.col("_key_offset") + F.col(_POS) + first.cast("long")).cast("long"))
        .drop(_PART, _POS, "_key_offset")
    )
