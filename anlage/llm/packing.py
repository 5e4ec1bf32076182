"""Best-fit packing of documents into training sequences of several lengths.

Documents are placed longest first, each into the fullest open sequence that
still holds it. If none does, the permitted length with the least cost per token
is opened, judged by how well the documents that are still to come would fill
it. At the end every sequence shrinks to the shortest permitted length that
holds its contents.

Rows are dealt at random into shards of about ``SHARD_ROWS``, packed apart. Each
shard has the length distribution of the whole, so what is lost against one
packing is the last few sequences of each shard.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 50_000


def best_fit(lengths: np.ndarray, costs: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, offset within the bin, and final size of the bin for each length.

    ``costs`` maps each permitted size to its cost; no length exceeds the largest.
    """
    order = np.argsort(lengths, kind="stable")
    rising = lengths[order].tolist()
    sizes = sorted(costs)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    room: list[tuple[int, int]] = []  # (free tokens, bin), sorted

    def cost_per_token(size: int, left: int) -> float:
        free = size - rising[left]
        while free and left and (left := bisect_right(rising, free, 0, left)):
            left -= 1
            if not rising[left]:
                break
            free -= rising[left]
        return costs[size] / max(size - free, 1)

    for at in range(len(rising) - 1, -1, -1):
        length = rising[at]
        spot = bisect_left(room, (length, -1))
        if spot < len(room):
            free, chosen = room.pop(spot)
        else:
            free = min((s for s in sizes if s >= length), key=lambda s: cost_per_token(s, at))
            chosen = len(filled)
            filled.append(0)
        bins[order[at]], offsets[order[at]] = chosen, filled[chosen]
        filled[chosen] += length
        insort(room, (free - length, chosen))
    final = np.array(sizes)[np.searchsorted(sizes, filled)] if filled else np.zeros(0, np.int64)
    return bins, offsets, final[bins]


def pack(docs: DataFrame, length: str, costs: dict[int, float]) -> DataFrame:
    """Place ``docs`` (``doc_id`` and a ``length`` column) in sequences.

    Returns a row per piece: doc_id, piece, begin (its first token in the
    document), length, bin, offset (its first token in the sequence) and
    capacity. A document longer than the largest size is cut into pieces of that
    size and a rest. A null or negative length counts as 0 and still gets a row.
    Repeated rows are placed one by one.
    """
    largest = max(costs)
    whole = F.greatest(F.coalesce(F.col(length).cast("long"), F.lit(0)), F.lit(0))
    items = docs.select("doc_id", whole.alias("whole"))
    last = F.greatest(F.ceil(F.col("whole") / largest) - 1, F.lit(0))
    pieces = items.select("doc_id", "whole", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "piece",
        (F.col("piece") * largest).alias("begin"),
        F.least(F.col("whole") - F.col("piece") * largest, F.lit(largest)).alias("length"),
    )
    rows = items.agg(F.sum(last + 1)).first()[0] or 0
    shards = -(-rows // SHARD_ROWS) or 1

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        bins, frame["offset"], frame["capacity"] = best_fit(frame["length"].to_numpy(), costs)
        frame["bin"] = bins * shards + frame["shard"]
        return frame.drop(columns="shard")

    # dealt by row number, so that a key with many rows spreads like any other
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))
    schema = "doc_id long, piece long, begin long, length long, offset long, capacity long, bin long"
    return dealt.groupBy("shard").applyInPandas(place, schema)
