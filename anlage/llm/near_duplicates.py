"""Near-duplicate documents: MinHash bands propose, odd sketches estimate, full
sets decide.

A document is the set of its distinct word shingles. One pass over the texts
takes ``SAMPLES`` MinHash values per document. The first ``BANDS * ROWS`` of
them form band keys: two sets of similarity 0.8 share none with a probability
below 1e-4. All of them are folded into an *odd sketch*, a bitmap that holds the
parity of the samples hashed to each bit. The population count of two sketches'
XOR estimates the similarity with a standard error of about 0.035 near 0.8, so
candidates whose estimate lies ``MARGIN`` below the limit are dropped unread.

Equal sets collapse to one class first, so a text repeated a million times
costs one comparison. Then, over the buckets of classes that share a band key:

1. each bucket proposes a spanning forest of its most similar sketches and a
   star around its most central one, fewer than two pairs for each member;
2. these are confirmed on the full sets, and components are formed;
3. where a bucket still holds similar sketches of several components, their full
   sets are compared in the bucket's own tasks, which return links alone. So a
   link that the forest passed over isn't lost, and no list of all pairs exists.

Large buckets are compared in blocks of ``BLOCK`` members; all tasks read a
bounded number of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.llm.components import connected_components
from anlage.llm.names import free_names
from anlage.llm.words import WordHasher, mix, shingles, text_slices
from anlage.operators.keys import stage_table

BANDS, ROWS, SAMPLES, BITS = 24, 5, 240, 512
MARGIN = 0.15
BLOCK = 1024

_random = np.random.default_rng(20240229)
_XOR = _random.integers(0, 1 << 32, SAMPLES, np.uint32)
_TIMES = _random.integers(0, 1 << 31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)


def _sets(data: np.ndarray, bounds: np.ndarray, words: int, hasher: WordHasher) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    hashes, _, first = hasher(data, bounds)
    runs, at = shingles(hashes, first, words)
    return [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:])]


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of non-empty sets."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets[:-1]], dtype=np.int64)]).astype(np.int64)
    least = np.empty((SAMPLES, len(sets)), np.uint64)
    for k in range(SAMPLES):
        least[k] = np.minimum.reduceat((values ^ _XOR[k]) * _TIMES[k], starts)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(sets), 1)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[row : BANDS * ROWS : ROWS] + np.uint64(1))
    samples = np.arange(SAMPLES, dtype=np.uint64)[:, None] << np.uint64(32)
    bit = (mix(least + samples) % np.uint64(BITS)).astype(np.int64) + np.arange(len(sets)) * BITS
    odd = np.bincount(bit.ravel(), minlength=BITS * len(sets)) & 1
    return keys.T.view(np.int64), np.packbits(odd.astype(np.uint8).reshape(-1, BITS), axis=1)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key, sketch and bands of each document.

    ``set_key`` is a 128-bit hash of the shingle set, null if the set is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, bounds, data in text_slices(batch["text"]):
                sets = _sets(data, bounds, words, hasher)
                full = [k for k, s in enumerate(sets) if len(s)]
                keys, sketches = [None] * len(sets), [None] * len(sets)
                bands: list = [None] * len(sets)
                if full:
                    band, sketch = _signatures([sets[k] for k in full])
                    for k, b, s in zip(full, band, sketch):
                        keys[k], bands[k], sketches[k] = xxhash.xxh3_128_digest(sets[k]), b, s.tobytes()
                part = batch.slice(row, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].cast(pa.int64()),
                        part["text_key"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(sketches, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_key", "sketch", "bands"],
                )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, set_key binary, sketch binary, bands array<long>"
    )


def _buckets(classes: DataFrame) -> DataFrame:
    """Members of the band buckets with several classes, dealt into blocks.

    Of buckets with the same members only one is kept. A bucket of m members
    has g = ceil(m / BLOCK) parts, and each member goes to the g pairs of parts
    that hold its own.
    """
    keyed = classes.select("node", F.explode("bands").alias("key"))
    sizes = (
        keyed.groupBy("key")
        .agg(
            F.count("node").alias("size"),
            F.min("node").alias("low"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
            F.sum(F.xxhash64("node", F.lit(1)) % (1 << 31)).alias("check"),
        )
        .where("size > 1")
        .groupBy("size", "low", "members", "check")
        .agg(F.min("key").alias("key"))
    )
    parts = F.ceil(F.col("size") / BLOCK)
    return (
        keyed.join(sizes.select("key", "size"), "key")
        .withColumn("part", F.pmod(F.xxhash64("node", F.lit(2)), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("node", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    )


def _estimates(one: np.ndarray, sketches: np.ndarray, size: int, sizes: np.ndarray, limit: float) -> np.ndarray:
    """Differing bits between a sketch and others; BITS where the sets' sizes
    alone keep the similarity under ``limit``."""
    bits = np.bitwise_count(sketches ^ one).sum(1, dtype=np.int64)
    return np.where(np.minimum(sizes, size) >= limit * np.maximum(sizes, size), bits, BITS)


def _forest(sketches: np.ndarray, sizes: np.ndarray, most: int, limit: float) -> set[tuple[int, int]]:
    """Pairs of a spanning forest that prefers similar sketches (Prim's method),
    and of a star around the sketch nearest to the majority of all bits: the
    text that many edited copies stem from is more like each than they are."""
    count, pairs = len(sizes), set()
    left = np.ones(count, bool)
    near, nearest = np.full(count, BITS), np.zeros(count, np.int64)
    for _ in range(count):
        node = int(np.argmin(np.where(left, near, BITS + 1)))
        if near[node] <= most:
            pairs.add((int(nearest[node]), node))
        left[node] = False
        bits = _estimates(sketches[node], sketches, sizes[node], sizes, limit)
        closer = bits < near
        near[closer], nearest[closer] = bits[closer], node
    if count > 2:
        common = np.packbits(np.unpackbits(sketches.view(np.uint8), axis=1).mean(0) > 0.5).view(np.uint64)
        centre = int(np.argmin(np.bitwise_count(sketches ^ common).sum(1, dtype=np.int64)))
        bits = _estimates(sketches[centre], sketches, sizes[centre], sizes, limit)
        pairs |= {(centre, int(k)) for k in np.flatnonzero(bits <= most) if k != centre}
    return pairs


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole blocks from frames sorted by block."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        block = frame["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1), len(frame)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if rest and rest[0]["block"].iat[0] != block[a]:
                yield pd.concat(rest) if len(rest) > 1 else rest[0]
                rest = []
            rest.append(frame.iloc[a:b])
    if rest:
        yield pd.concat(rest)


def _most_bits(limit: float) -> int:
    """The differing bits expected at ``MARGIN`` below the limit."""
    share = (1 - 2 / BITS) ** (2 * SAMPLES * (1 - limit + MARGIN))
    return int(BITS * (1 - share) / 2)


def _sketches(block: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(block["sketch"]), np.uint64).reshape(len(block), -1)


def _by_block(members: DataFrame) -> DataFrame:
    return members.repartition("block").sortWithinPartitions("block")


def _propose(members: DataFrame, limit: float) -> DataFrame:
    """A forest and a star of similar sketches for each block."""
    most = _most_bits(limit)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(frames):
            pairs = _forest(_sketches(block), block["n_shingles"].to_numpy(), most, limit)
            if pairs:
                yield pd.DataFrame(block["node"].to_numpy()[np.array(sorted(pairs))], columns=["a", "b"])

    pairs = _by_block(members).mapInPandas(run, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _undecided(members: DataFrame, limit: float) -> DataFrame:
    """The members whose sketch looks like one of another component in their block."""
    most = _most_bits(limit)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(frames):
            labels, sizes = block["label"].to_numpy(), block["n_shingles"].to_numpy()
            if (labels == labels[0]).all():
                continue
            sketches, open_ = _sketches(block), np.zeros(len(block), bool)
            for k in range(1, len(block)):
                like = _estimates(sketches[k], sketches[:k], sizes[k], sizes[:k], limit) <= most
                like &= labels[:k] != labels[k]
                open_[:k] |= like
                open_[k] |= like.any()
            yield block[open_]

    return _by_block(members).mapInPandas(run, members.schema)


def _links_between(members: DataFrame, sets: DataFrame, limit: float, percent: int) -> DataFrame:
    """Confirmed links between components, at most one for each pair that a
    block joins, from the full sets of its members."""
    most = _most_bits(limit)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(frames):
            nodes, sizes, sketches = block["node"].to_numpy(), block["n_shingles"].to_numpy(), _sketches(block)
            labels = block["label"].to_numpy().copy()
            full = [np.frombuffer(x, np.uint64) for x in block["shingles"]]
            links = []
            for k in range(1, len(nodes)):
                like = _estimates(sketches[k], sketches[:k], sizes[k], sizes[:k], limit) <= most
                others = np.flatnonzero(like & (labels[:k] != labels[k]))
                for few in np.split(others, range(64, len(others), 64)):
                    few = few[labels[few] != labels[k]]
                    if not len(few):
                        continue
                    theirs = np.concatenate([full[j] for j in few])
                    spot = np.minimum(np.searchsorted(full[k], theirs), len(full[k]) - 1)
                    starts = np.concatenate([[0], np.cumsum(sizes[few])[:-1]])
                    both = np.add.reduceat((full[k][spot] == theirs).astype(np.int64), starts)
                    for j in few[100 * both >= percent * (sizes[few] + sizes[k] - both)]:
                        if labels[j] != labels[k]:
                            links.append((nodes[j], nodes[k]))
                            labels[labels == labels[j]] = labels[k]
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    return _by_block(members.join(sets, "node")).mapInPandas(run, "a long, b long").distinct()


def _full_sets(nodes: DataFrame, classes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``node`` and its sorted shingles, read again from the texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, bounds, data in text_slices(batch["text"]):
                sets = _sets(data, bounds, words, hasher)
                wanted = batch.slice(row, len(sets))
                kept = [
                    (n, s.tobytes())
                    for n, key, s in zip(wanted["node"].to_pylist(), wanted["set_key"].to_pylist(), sets)
                    if xxhash.xxh3_128_digest(s) == key
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in kept], pa.int64()), pa.array([k[1] for k in kept], pa.binary())],
                    ["node", "shingles"],
                )

    wanted = nodes.join(classes, "node").select("node", "set_key", F.col("doc_id").alias("id"))
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["id"])).select("node", "set_key", "text")
    return stage_table(texts.mapInArrow(read, "node long, shingles binary").dropDuplicates(["node"]), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left, right = (sets.select(F.col("node").alias(k), F.col("shingles").alias(v)) for k, v in ("ax", "by"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of each row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, text_key (xxhash64 of the text), n_shingles, component_id
    (the least doc_id reachable over links of at least ``percent`` % Jaccard
    similarity) and first (true for one row of each group: that of the least
    doc_id, among equal ones the first read).

    Words are split at ASCII white space, with A-Z lower-cased. Null, empty and
    blank texts have no shingles and are groups of their own. Rows may repeat; a
    null doc_id joins its group but is never its component_id, unless the group
    has no other. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows = stage_table(
        signatures(docs, words).withColumn("row", F.monotonically_increasing_id()), "signatures"
    )
    sets = rows.where("set_key is not null").groupBy("set_key").agg(F.min("row").alias("node"), F.min("doc_id").alias("least"))
    sets = stage_table(sets, "shingle-classes")
    classes = rows.join(sets.select("node"), rows["row"] == sets["node"]).select(
        "node", "doc_id", "n_shingles", "set_key", "sketch", "bands"
    )
    members = stage_table(_buckets(classes).join(classes.select("node", "n_shingles", "sketch"), "node"), "buckets")
    limit = percent / 100
    proposed = stage_table(_propose(members, limit), "pairs")
    ends = proposed.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = stage_table(_confirmed(proposed, _full_sets(ends, classes, docs, words), percent), "confirmed")
    labels = connected_components(links)
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    rest = stage_table(_undecided(labelled, limit), "undecided")
    if not rest.isEmpty():
        full = _full_sets(rest.select("node").distinct(), classes, docs, words)
        more = stage_table(_links_between(rest, full, limit, percent), "confirmed")
        if not more.isEmpty():
            stars = labels.select(F.col("node").alias("a"), F.col("label").alias("b"))
            labels = connected_components(stars.unionByName(more))
    groups = sets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    roots = groups.groupBy("label").agg(F.min("least").alias("component_id"))
    groups = groups.join(roots, "label").select("set_key", "label", "component_id")
    found = rows.select("row", "doc_id", "text_key", "n_shingles", "set_key").join(groups, "set_key", "left")
    firsts = (
        found.where("label is not null and doc_id <=> component_id").groupBy("label").agg(F.min("row").alias("first_row"))
    )
    return found.join(firsts, "label", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("row") == F.col("first_row"), F.lit(True)).alias("first"),
    )


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies of others: of each group the row
    with the least doc_id stays. Texts without words all stay; of rows with the
    same doc_id and text one stays. Columns are those of ``docs``."""
    id_, key, text_key = free_names(docs, "id", "key", "text_key")
    kept = near_duplicate_groups(docs.select("doc_id", "text"), words, percent).where("first").select(F.col("doc_id").alias(id_), F.col("text_key").alias(key))
    keyed = docs.withColumn(text_key, F.xxhash64("text"))
    at = keyed["doc_id"].eqNullSafe(F.col(id_)) & (keyed[text_key] == F.col(key))
    return keyed.join(kept.distinct(), at, "left_semi").dropDuplicates(["doc_id", text_key]).drop(text_key)
