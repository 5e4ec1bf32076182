"""Exact search for the highest inner products, with a cover tree on both sides.

Distinct vectors are dealt into cells around pivots, queries likewise. A pair of
a query cell and a data cell is kept only if the bound

    q . p  <=  cq . cp + |cq| rp + |cp| rq + rq rp

for vectors within rq and rp of the centres cq and cp can beat the cell's worst
k-th score, which the pivots give at first. A task searches one part of the data for
all its queries left: both get a cover tree, and pairs of nodes are pruned by the
same bound against the scores found so far. Pairs of leaves are scored as a matrix.

Equal vectors have equal scores, so each distinct vector keeps only its k + 1 least
ids, and equal queries are searched once: a vector repeated a million times costs
little more than one, and ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anlage.operators.keys import stage_table

#: Vectors in a part of the data, queries searched in one task, and pivots at most.
CELL, QUERIES, PIVOTS = 32_768, 8192, 256
#: Vectors in a tree's leaves. A node that would have more children than this stays a
#: leaf: its points lie too far apart for smaller balls to be of use.
LEAF, CHILDREN = 512, 32
#: Columns scored at once.
BLOCK = 4096


class CoverTree:
    """Nested balls: each node's children have centres more than half its scale
    apart and cover its points within half its scale."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(float)
        self.nodes: list[tuple[np.ndarray, np.ndarray, float, list[int]]] = []  # centre, members, radius, children
        if len(points):
            self._grow(np.arange(len(points)), 0)

    def _grow(self, members: np.ndarray, centre: int) -> int:
        place = self.points[centre]
        radius = float(np.sqrt(((self.points[members] - place) ** 2).sum(1)).max())
        me, parts = len(self.nodes), []
        self.nodes.append((place, members, radius, []))
        left = members if len(members) > LEAF and radius > 0 else members[:0]
        while len(left) and len(parts) < CHILDREN:
            head = centre if not parts else left[0]
            near = ((self.points[left] - self.points[head]) ** 2).sum(1) <= (radius / 2) ** 2
            parts.append((left[near], head))
            left = left[~near]
        if not len(left):
            self.nodes[me][3].extend([self._grow(*part) for part in parts])
        return me


class Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.floor = k, floor.astype(float)
        self.scores = np.full((len(floor), k), -np.inf)
        self.ids = np.full((len(floor), k), np.iinfo(np.int64).max)

    def worst(self, mine: np.ndarray) -> np.ndarray:
        return np.maximum(self.floor[mine], self.scores[mine, -1])

    def add(self, mine: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``scores`` of the queries ``mine`` (rows) with the rows ``ids`` (columns)."""
        least = self.worst(mine)
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, 1)[:, -self.k])
        row, column = np.nonzero(scores >= least[:, None])
        if not len(row):
            return
        changed = np.unique(row)
        old = np.repeat(changed, self.k)
        query = np.concatenate([old, row])
        score = np.concatenate([self.scores[mine[changed]].ravel(), scores[row, column]])
        id_ = np.concatenate([self.ids[mine[changed]].ravel(), ids[column]])
        order = np.lexsort((id_, -score, query))
        starts = np.searchsorted(query[order], changed)
        kept = order[starts[:, None] + np.arange(self.k)]
        self.scores[mine[changed]], self.ids[mine[changed]] = score[kept], id_[kept]


def dual_search(queries: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, score and id of the k best among ``data`` for each query.

    ``floor`` is a score that at least k rows are known to reach; lower ones are not
    returned. Scores must be exact in double precision.
    """
    best, left, right = Best(floor, k), CoverTree(queries), CoverTree(data)

    def bound(a: int, b: int) -> float:
        (cq, _, rq, _), (cp, _, rp, _) = left.nodes[a], right.nodes[b]
        return float(cq @ cp + np.linalg.norm(cq) * rp + np.linalg.norm(cp) * rq + rq * rp)

    order = count()
    pairs = [(-bound(0, 0), next(order), 0, 0)] if left.nodes and right.nodes else []
    while pairs:
        most, _, a, b = heapq.heappop(pairs)
        (_, mine, rq, below_a), (_, theirs, rp, below_b) = left.nodes[a], right.nodes[b]
        if -most + 0.5 < best.worst(mine).min():
            continue
        if below_a and (rq >= rp or not below_b):
            split = [(x, b) for x in below_a]
        elif below_b:
            split = [(a, y) for y in below_b]
        else:
            split = []
            for some in np.split(mine, range(LEAF, len(mine), LEAF)):
                for columns in np.split(theirs, range(BLOCK, len(theirs), BLOCK)):
                    best.add(some, left.points[some] @ right.points[columns].T, ids[columns])
        for x, y in split:
            limit = bound(x, y)
            if limit + 0.5 >= best.worst(left.nodes[x][1]).min():
                heapq.heappush(pairs, (-limit, next(order), x, y))
    query, place = np.nonzero(best.scores > -np.inf)
    return query, best.scores[query, place].astype(np.int64), best.ids[query, place]


def _cells(vectors: DataFrame, pivots: np.ndarray, rows: int) -> tuple[DataFrame, pd.DataFrame]:
    """``vectors`` with their nearest pivot's cell and part, and each part's radius."""
    norms = (pivots**2).sum(1)

    def nearest(frames):
        for frame in frames:
            x = np.stack(frame["vector"].to_numpy()).astype(float)
            apart = (x**2).sum(1)[:, None] + norms - 2 * x @ pivots.T
            frame["cell"] = apart.argmin(1)
            frame["away"] = np.sqrt(np.maximum(apart.min(1), 0))
            yield frame

    schema = ", ".join(f"{n} {t}" for n, t in vectors.dtypes) + ", cell long, away double"
    dealt = stage_table(vectors.mapInPandas(nearest, schema), "cells")
    sizes = dealt.groupBy("cell").agg(F.ceil(F.count("cell") / rows).alias("parts"))
    dealt = dealt.join(F.broadcast(sizes), "cell").withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts"))).drop("parts")
    return dealt, dealt.groupBy("cell", "part").agg(F.max("away").alias("radius"))


def top_inner_products(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The k rows with the highest inner product for each query row.

    ``vectors`` has vec_id and vector (array of bigint, all of one length);
    ``is_query`` is a condition on its rows. A query's own row is no candidate.
    Returns query_id, rank (from 1), vec_id and score; fewer than k rows if there
    are no more. Rows with a null id or vector take no part; each id should be
    unique.
    """
    rows = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector", is_query.alias("asks"))
    few = Window.partitionBy("vector", "salt").orderBy("vec_id")
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
    least = salted.withColumn("n", F.row_number().over(few)).where(F.col("n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    data = stage_table(least.select("vector", F.explode(F.slice("ids", 1, k + 1)).alias("id")), "vectors")
    queries = stage_table(rows.where("asks").groupBy("vector").agg(F.min("vec_id").alias("query")), "query-vectors")
    sample = data.orderBy(F.xxhash64("vector"), "vector", "id").limit(PIVOTS).toPandas()
    if not len(sample):
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).limit(0)
    pivots = np.stack(sample["vector"].to_numpy()).astype(float)

    # a score that k + 1 rows reach, from the pivots alone
    @F.pandas_udf("double")
    def reached(vector: pd.Series) -> pd.Series:
        scores = np.stack(vector.to_numpy()).astype(float) @ pivots.T if len(vector) else np.zeros((0, 0))
        enough = scores.shape[1] > k
        return pd.Series(np.partition(scores, -k - 1, 1)[:, -k - 1] if enough else np.full(len(vector), -np.inf))

    heads = pivots[: max(1, min(len(pivots), data.count() // CELL + 1))]
    cells, radii = _cells(data, heads, CELL)
    asked, spans = _cells(queries.withColumn("floor", reached("vector")), heads, QUERIES // 8)
    lengths = np.sqrt((heads**2).sum(1))
    spans = spans.join(asked.groupBy("cell", "part").agg(F.min("floor").alias("floor")), ["cell", "part"])

    # one row for every CELL vectors, so a billion vectors make a table of 1 MB
    known = radii.toPandas()
    centres, theirs = heads[known["cell"].to_numpy()], known["radius"].to_numpy()

    def prune(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for cell, part, radius, floor in frame[["cell", "part", "radius", "floor"]].itertuples(index=False):
                most = centres @ heads[cell] + lengths[cell] * theirs + np.sqrt((centres**2).sum(1)) * radius + radius * theirs
                kept = known[most + 0.5 >= floor]
                yield pd.DataFrame({"qc": cell, "qp": part, "cell": kept["cell"], "part": kept["part"]})

    pairs = stage_table(spans.mapInPandas(prune, "qc long, qp long, cell long, part long"), "cell-pairs")
    groups = F.pmod(F.xxhash64("qc", "qp"), F.lit(queries.count() // QUERIES + 1)).alias("queries")
    pairs = pairs.select("*", groups)
    left = asked.select(F.col("cell").alias("qc"), F.col("part").alias("qp"), "query", "vector", "floor").join(pairs, ["qc", "qp"])
    right = cells.select("cell", "part", "vector", "id").join(pairs.select("cell", "part", F.col("queries").alias("group")).distinct(), ["cell", "part"])

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query": [], "score": [], "id": []})
        query, score, found = dual_search(np.stack(a["vector"].to_numpy()), np.stack(b["vector"].to_numpy()), b["id"].to_numpy(), k + 1, a["floor"].to_numpy())
        return pd.DataFrame({"query": a["query"].to_numpy()[query], "score": score, "id": found})

    tasks = left.groupBy("cell", "part", "queries").cogroup(right.groupBy("cell", "part", "group"))
    found = tasks.applyInPandas(search, "query long, score long, id long")
    highest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    merged = found.withColumn("n", F.row_number().over(highest)).where(F.col("n") <= k + 1).groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "score", "id"))).alias("found"))
    answers = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(queries.join(merged, "query"), "vector")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("place", "f")).select("query_id", (F.col("place") + 1).alias("rank"), F.col("f.id").alias("vec_id"), "f.score")
