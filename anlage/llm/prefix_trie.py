"""The prefix trie of a set of conversations: which beginnings they share.

A node stands for a different sequence of first turns, and is named by the smallest
conversation that begins with it and its depth. The trie tells how much text is
stored or trained on repeatedly, and where conversations part.

Turns are sorted by conversation and number over all tasks, so a conversation may
have any number of them. Each task hashes the prefixes of its own turns, and the
hashes of a conversation that began in an earlier task are carried on. Prefixes
are told apart by 128 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.llm.centroids import PIECE, subtree_sums
from anlage.operators.keys import stage_table

#: Odd bases of the two prefix hashes.
BASES = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]
#: Conversation ids are joined for hashing in ranges of 2^10.
ID_BITS = 10
NOBODY = hashlib.sha256().hexdigest()


def _shifted(values: np.ndarray, base: np.uint64, places: np.ndarray | int) -> np.ndarray:
    """``values`` times ``base`` to the power of ``places``, modulo 2^64."""
    with np.errstate(over="ignore"):
        return values * np.power(base, np.asarray(places, np.uint64))


def _local_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation within this task, and hash its prefixes."""
    part, last, sums = TaskContext.get().partitionId(), (None, 0), [np.uint64(0)] * 2
    for batch in batches:
        if not len(batch):
            continue
        chain = batch["conv_id"].to_numpy()
        starts = np.flatnonzero(np.append(True, chain[1:] != chain[:-1]))
        lengths = np.diff(np.append(starts, len(chain)))
        follows = chain[0] == last[0]
        place = np.arange(len(chain)) - np.repeat(starts, lengths) + np.where(np.arange(len(chain)) < lengths[0], last[1] * follows, 0)
        hashes = []
        for k, base in enumerate(BASES):
            terms = _shifted(batch[f"h{k}"].to_numpy().view(np.uint64), base, place)
            running = np.cumsum(terms)
            carried = running[starts] - terms[starts]
            carried[0] = np.uint64(0) - sums[k] if follows else np.uint64(0)
            hashes.append(running - np.repeat(carried, lengths))
            sums[k] = hashes[-1][-1]
        last = (chain[-1], int(place[-1]) + 1)
        columns = [batch["conv_id"], pa.array(np.full(len(chain), part)), pa.array(place + 1), *[pa.array(h.view(np.int64)) for h in hashes], batch["words"]]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "depth", "h0", "h1", "words"])


def _carried(parts: list) -> dict[int, tuple[int, int, np.ndarray]]:
    """For each task that goes on with an earlier conversation: its id, the turns before, and their hashes."""
    found, running = {}, (None, 0, np.zeros(2, np.uint64))
    for row in sorted(parts, key=lambda r: r["part"]):
        first, last = ((r["conv_id"], abs(r["n"]), np.array([r["h0"], r["h1"]], np.int64).view(np.uint64)) for r in (row["first"], row["last"]))
        if first[0] == running[0]:
            found[row["part"]] = running
            shifted = np.array([_shifted(h, base, running[1]) for h, base in zip(first[2], BASES)])
            first = (first[0], running[1] + first[1], running[2] + shifted)
        running = first if first[0] == last[0] else last
    return found


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), the prefix's hashes ``h0`` and ``h1``, and the
    ``words`` of the turn, for every row of ``turns``."""
    said = [F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *said)
    width = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    # the row's own number parts equal rows, should one be repeated very often
    ranged = rows.repartitionByRange(width, *order, F.monotonically_increasing_id()).sortWithinPartitions(*order)
    hashed = ranged.select(
        "conv_id", F.xxhash64("role", "text").alias("h0"), F.xxhash64(F.lit(1), "role", "text").alias("h1"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    )
    local = stage_table(hashed.mapInArrow(_local_prefixes, "conv_id long, part long, depth long, h0 long, h1 long, words long"), "turn-prefixes")

    def end(sign: int):
        return F.struct("conv_id", (F.col("depth") * sign).alias("n"), "h0", "h1")

    # one row for each task
    carried = _carried(local.groupBy("part").agg(F.min(end(-1)).alias("first"), F.max(end(1)).alias("last")).collect())

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chain, part, depth = (batch[c].to_numpy() for c in ("conv_id", "part", "depth"))
            depth, hashes = depth.copy(), [batch[f"h{k}"].to_numpy().view(np.uint64).copy() for k in range(2)]
            for number in np.unique(part).tolist():
                if number in carried:
                    conversation, before, sums = carried[number]
                    rows = (part == number) & (chain == conversation)
                    depth[rows] += before
                    for k, base in enumerate(BASES):
                        hashes[k][rows] = sums[k] + _shifted(hashes[k][rows], base, before)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(depth), *[pa.array(h.view(np.int64)) for h in hashes], batch["words"]], ["conv_id", "depth", "h0", "h1", "words"])

    return local.mapInArrow(carry, "conv_id long, depth long, h0 long, h1 long, words long") if carried else local.drop("part")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ``chain`` ids that end at each node, in rising order.

    Ids are joined by ranges first, so the task that hashes a node where very many
    conversations end reads a row for each range, and holds one batch of them.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("chain")), lambda i: i.cast("string")), ",")
    ranges = ends.groupBy("node", "depth", F.shiftright("chain", ID_BITS).alias("range")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in ("node", "depth", "ids"))):
                if key == node:
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield _digest_batch(done)
        yield _digest_batch([(*node, digest.hexdigest())] if node else [])

    dealt = ranges.repartition("node", "depth").sortWithinPartitions("node", "depth", "range").select("node", "depth", "ids")
    return dealt.mapInArrow(run, "chain long, depth long, ends_sha256 string")


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["chain", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, piece: int = PIECE) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are read in the order of ``turn`` (null first, ties by role and text), a
    null role or text as an empty one. ``conversations`` may name further
    conversations (``conv_id``), which have no turns and end at the root. Rows
    without a conv_id are left out; without any conversation there is no node.

    Returns ``conv_id`` (smallest conversation that begins with the node's turns),
    ``depth`` (number of turns; the root has 0), ``parent_conv_id`` (null for the
    root), ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves``
    (nodes without children in the subtree, itself included), ``saved_tokens`` (words
    of the subtree's turns that are repeated: those of each node's last turn, for
    every conversation but one) and ``ends_sha256`` (of the decimal ids of the
    conversations that end here, in rising order, comma-joined).
    """
    steps = stage_table(prefixes(turns), "conversation-prefixes")
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("length"))
    if conversations is not None:
        more = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("length"))
        lengths = lengths.unionByName(more).groupBy("conv_id").agg(F.max("length").alias("length"))
    nothing = F.lit(0).cast("long")
    roots = lengths.select("conv_id", nothing.alias("depth"), nothing.alias("h0"), nothing.alias("h1"), nothing.alias("words"), "length")
    rows = stage_table(steps.join(lengths, "conv_id").unionByName(roots), "conversation-steps")
    # the weight of a subtree: its turns, counted for each conversation
    nodes = rows.groupBy("depth", "h0", "h1").agg(
        F.min("conv_id").alias("node"), F.count("conv_id").alias("n_convs"), F.max("words").alias("words"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight")
    )
    nodes = stage_table(nodes, "trie-nodes")
    joined = rows.join(nodes.drop("words", "n_convs"), ["depth", "h0", "h1"])
    paths = stage_table(joined.select(F.col("conv_id").alias("chain"), "depth", "node", "weight", (F.col("depth") == F.col("length")).alias("ends")), "trie-paths")

    # a node's parent is one step up on the path of its smallest conversation
    above = paths.select(F.col("chain").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("up_chain"))
    known = stage_table(nodes.join(above, ["node", "depth"], "left").withColumnRenamed("node", "chain").drop("h0", "h1"), "trie-parents")
    children = known.groupBy(F.col("up_chain").alias("chain"), (F.col("depth") - 1).alias("depth")).agg(F.count("chain").alias("n_children"))
    known = stage_table(known.join(children, ["chain", "depth"], "left").fillna(0, ["n_children"]), "trie-children")

    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    up_depth = F.when(F.col("up_chain").isNotNull(), F.col("depth") - 1)
    forest = known.select("chain", "depth", "up_chain", up_depth.alias("up_depth"), "weight", leaf.alias("n_leaves"), saved.alias("saved_tokens"))
    sums = subtree_sums(forest, paths.drop("ends"), ["n_leaves", "saved_tokens"], piece)
    whole = known.join(sums, ["chain", "depth"]).join(_digests(paths.where("ends")), ["chain", "depth"], "left")
    names = [F.col("chain").alias("conv_id"), "depth", F.col("up_chain").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return whole.select(*names, F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"))
