"""Mixing sources of documents to target weights, exactly and repeatably.

``source_targets`` shares a budget of tokens out by weight; what a source can't
give, even repeated, goes to the others. ``mix`` then takes each source's
documents in the order of a hash, as often as its target holds the whole source,
and cuts the last round at the exact token.

All sources are sorted together, by source and hash, so a large source spreads
over many tasks. Each task adds up its own tokens, and the totals of the tasks
before it come on top.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anlage.operators.keys import stage_table


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """How many tokens each source gives.

    ``sizes`` has one row per source: ``source`` and ``source_size``. In the order
    of the sources (null last) ``weights`` apply in turn, again from the first
    after the last. The ``share`` of all tokens is dealt out by weight, but no
    source gives more than ``most`` times its size; the rest is dealt out among the
    others. Returns ``sizes`` with ``target``. A source without tokens gives none.

    The windows hold one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("n") - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).withColumn("weight", weight)
    most_given = F.col("source_size") * F.lit(float(most))
    # sources fill up in the order of limit over weight; the level is what a weight of 1 gives.
    # It rises while sources are full and falls afterwards, so the highest one holds
    filling = Window.orderBy(most_given / F.col("weight"), "n")
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum(most_given).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = ranked.withColumn("level", level).withColumn("full", most_given <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    target = F.when(F.col("full"), most_given).otherwise(common * F.col("weight"))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has doc_id, source and ``size`` in tokens; ``targets`` comes from
    ``source_targets``. Returns doc_id, source, size, source_size, target and
    ``taken``: size for each whole round through the source, and in the last round
    size again up to the source's target, where one document is cut. So the taken
    tokens of a source add up to its target, rounded down.

    Another ``seed`` gives another order. A null or negative size counts as 0, and
    repeated rows are taken one by one. Rows that are equal in doc_id, source and
    size may swap places, which changes no result.
    """
    size = F.greatest(F.coalesce(F.col("size").cast("long"), F.lit(0)), F.lit(0))
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")).withColumn("key", key)
    # the row's own number parts equal rows, should one be repeated very often
    order = ["source", "key", "doc_id", "size", F.monotonically_increasing_id()]
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(width, *order).sortWithinPartitions("source", "key", "doc_id", "size").drop("key")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, source, total = TaskContext.get().partitionId(), object(), 0
        for batch in batches:
            if not len(batch):
                continue
            names = pc.fill_null(batch["source"], "").to_numpy(zero_copy_only=False)
            known = batch["source"].is_valid().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (known[1:] != known[:-1])))
            sizes = batch["size"].to_numpy()
            sums = np.cumsum(sizes) - sizes
            first = batch["source"][0].as_py()
            carried = np.where(np.arange(len(starts)) == 0, total if first == source else 0, -sums[starts])
            before = sums + np.repeat(carried, np.diff(np.append(starts, len(sizes))))
            source, total = batch["source"][-1].as_py(), int(before[-1] + sizes[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(sizes), part)), pa.array(before)], [*batch.schema.names, "part", "before"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, size long, part long, before long"
    summed = stage_table(ranged.mapInArrow(add_up, schema), "running-sizes")
    # a row for each task and source that meet
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = summed.groupBy("source", "part").agg(F.sum("size").alias("n"))
    parts = parts.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = parts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    placed = summed.join(parts.drop("n", "source").withColumnRenamed("part", "at"), (F.col("part") == F.col("at")) & F.col("source").eqNullSafe(F.col("name")))
    return placed.select("doc_id", "source", "size", "source_size", "target", _taken(F.col("before") + F.col("offset")).alias("taken"))


def _taken(before: Column) -> Column:
    """Tokens taken of a document that has ``before`` tokens of its source before it."""
    target = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    last = target - rounds * F.col("source_size") - before
    return (rounds * F.col("size") + F.greatest(F.least(F.col("size"), last), F.lit(0))).cast("long")
