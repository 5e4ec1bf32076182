"""Sums over all subtrees of a forest, by centroid decomposition.

Adding values up towards the roots level by level takes as many steps as the
forest is deep. Instead, a component is split at its centroid, a node that leaves
no part with more than half of the nodes. Each part is added up by itself, and the
total below the centroid is added to every node on the way from there to the
component's top.

A forest too large for one task is first cut into components of bounded size.
Nodes whose subtrees weigh about the same, in units of ``piece``, form one: small
subtrees stay whole, and above them each component is a path. Components then
become the nodes of a smaller forest, which is added up in the same way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.operators.keys import stage_table

#: Nodes of a component at most, and about as many in a task's group.
PIECE = 8192


def centroid_sums(parents: list[int], values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` (a row per node) over each node's subtree.

    ``parents`` holds each node's parent, which comes before it, or -1.
    """
    below: list[list[int]] = [[] for _ in parents]
    size, cut, sums = [1] * len(parents), [False] * len(parents), np.zeros_like(values)
    for node in range(len(parents) - 1, -1, -1):
        if (up := parents[node]) >= 0:
            below[up].append(node)
            size[up] += size[node]

    def add_up(top: int) -> np.ndarray:
        """Add up the component under ``top``; returns its total."""
        centre, half = top, size[top] / 2
        while (heavy := next((c for c in below[centre] if size[c] > half and not cut[c]), None)) is not None:
            centre = heavy
        total = values[centre].copy()
        for child in below[centre]:
            if not cut[child]:
                total += add_up(child)
        sums[centre] += total
        if centre == top:
            return total
        cut[centre], node = True, centre
        while node != top:
            node = parents[node]
            size[node] -= size[centre]
            sums[node] += total
        return total + add_up(top)

    for node, up in enumerate(parents):
        if up < 0:
            add_up(node)
    return sums


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str], piece: int = PIECE, unit: int | None = None) -> DataFrame:
    """``chain``, ``depth`` and the sums of ``values`` over each node's subtree.

    A node is known by (``chain``, ``depth``), its parent by (``up_chain``,
    ``up_depth``), null for a root. ``weight`` counts at least 1 for each node of
    the node's subtree. ``paths`` leads down to the nodes: each ``chain`` has a row
    for every ``depth`` from a root to its last node, with the node's own chain
    (``node``) and ``weight``.
    """
    unit = unit or piece
    band = F.expr(f"weight div {unit}L")
    tops = paths.groupBy("chain", band.alias("band")).agg(F.min(F.struct("depth", "node")).alias("top"))
    placed = stage_table(
        nodes.withColumn("band", band).join(tops, ["chain", "band"]).withColumns({"top_chain": F.col("top.node"), "top_depth": F.col("top.depth")}).drop("top"),
        "components",
    )
    count, highest = placed.agg(F.count("chain"), F.max("band")).first()
    if highest:
        placed = _with_parts_below(placed, paths, values, piece, unit)

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("depth", ignore_index=True)
        at = {key: k for k, key in enumerate(zip(frame["chain"], frame["depth"]))}
        inner = (frame["chain"] != frame["top_chain"]) | (frame["depth"] != frame["top_depth"])
        parents = [at[up] if has_up else -1 for has_up, up in zip(inner, zip(frame["up_chain"], frame["up_depth"]))]
        frame[values] = centroid_sums(parents, frame[values].to_numpy(np.int64))
        return frame[["chain", "depth", *values]]

    groups = max(1, -(-count // piece))
    dealt = placed.withColumn("group", F.pmod(F.xxhash64("top_chain", "top_depth"), F.lit(groups))).fillna(0, ["up_chain", "up_depth"])
    return dealt.groupBy("group").applyInPandas(solve, "chain long, depth long, " + ", ".join(f"{v} long" for v in values))


def _with_parts_below(placed: DataFrame, paths: DataFrame, values: list[str], piece: int, unit: int) -> DataFrame:
    """``placed`` with the sums of all components further down added to the nodes they hang on."""
    is_top = (F.col("chain") == F.col("top_chain")) & (F.col("depth") == F.col("top_depth"))

    def add(rows: DataFrame, parts: DataFrame) -> DataFrame:
        hung = parts.where("up_chain is not null").groupBy(F.col("up_chain").alias("chain"), F.col("up_depth").alias("depth"))
        gifts = hung.agg(*[F.sum(v).alias(f"more_{v}") for v in values])
        joined = rows.join(gifts, ["chain", "depth"], "left")
        return joined.withColumns({v: F.col(v) + F.coalesce(f"more_{v}", F.lit(0)) for v in values}).drop(*[f"more_{v}" for v in values])

    def components(rows: DataFrame) -> DataFrame:
        of_top = [F.max(F.when(is_top, F.col(c))).alias(c) for c in ("up_chain", "up_depth", "weight")]
        found = rows.groupBy("top_chain", "top_depth").agg(*of_top, *[F.sum(v).alias(v) for v in values])
        return found.withColumnsRenamed({"top_chain": "chain", "top_depth": "depth"})

    small, large = placed.where("band = 0"), placed.where("band > 0")
    large = stage_table(add(large, components(small)), "large-components")
    parts = stage_table(components(large), "component-totals")
    # a component's parent is the component that holds its top's parent
    homes = large.select(F.col("chain").alias("up_chain"), F.col("depth").alias("up_depth"), "top_chain", "top_depth")
    smaller = parts.join(homes, ["up_chain", "up_depth"], "left").drop("up_chain", "up_depth").withColumnsRenamed({"top_chain": "up_chain", "top_depth": "up_depth"})
    sums = subtree_sums(smaller, paths, values, piece, unit * piece)
    hung = sums.join(parts.select("chain", "depth", "up_chain", "up_depth"), ["chain", "depth"])
    return small.unionByName(add(large, hung))
