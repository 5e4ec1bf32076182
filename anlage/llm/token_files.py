"""Token files: documents as token ids, in the order of doc_id, Simple-8b coded.

A file set is a Parquet folder. Each row holds the ids of some neighbouring
documents: ``part`` and ``start`` (place of its first id within the part), the
documents' ``doc_ids`` and ``sizes``, and the coded ``words`` with the first
word of each block and the escaped values. Parts follow each other in the order
of doc_id; documents with a null id come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anlage.llm import simple8b
from anlage.llm.words import WordHasher, text_slices

#: Words whose ids a Python worker remembers at once; then it starts anew.
CACHED_WORDS = 1_000_000
#: Words encoded as one text.
LINE_WORDS = 500


class WordTokenizer:
    """Encodes texts word by word, each different word once.

    Right for tokenizers whose tokens never span ASCII white space and that
    ignore the case of A-Z. Words are told apart by 64-bit hashes.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_str(definition).encode_batch
        self.hasher = WordHasher()
        self.reset()

    def reset(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode_words(self, data: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at these places, and the number of ids of each.

        Many words are encoded as one text; a token belongs to the word that it begins in.
        """
        words = [data[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
        lines = [b"\n".join(words[k : k + LINE_WORDS]) for k in range(0, len(words), LINE_WORDS)]
        ids, sizes = [], []
        for k, (line, found) in enumerate(zip(lines, self.encode([x.decode() for x in lines], add_special_tokens=False))):
            lengths = [len(x) + 1 for x in words[k * LINE_WORDS : (k + 1) * LINE_WORDS]]
            characters = np.cumsum(np.frombuffer(line, np.uint8) & 0xC0 != 0x80) - 1
            starts = characters[np.cumsum([0, *lengths[:-1]])]
            tokens = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.searchsorted(starts, tokens, "right") - 1, minlength=len(lengths)))
        return np.concatenate(ids), np.concatenate(sizes)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the number of ids of each."""
        if len(self.known) > CACHED_WORDS:
            self.reset()
        hashes, at, first = self.hasher(data, bounds)
        different, shown, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = different.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        if new:
            ends = np.minimum(np.append(at[1:], len(data))[shown[new]], bounds[np.searchsorted(bounds, at[shown[new]], "right")])
            ids, sizes = self.encode_words(data.tobytes(), at[shown[new]], ends)
            self.known.update(zip([keys[k] for k in new], range(len(self.known), len(keys) + len(self.known))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
        word = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which.ravel()]
        counts = self.starts[word + 1] - self.starts[word]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[word] - before[:-1], counts) + np.arange(before[-1])]
        return ids, np.diff(before[first])


@cache
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer that all tasks of one Python worker share, with its words."""
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to the new folder ``path``.

    ``definition`` is the tokenizer's JSON text. Every document ends with
    ``end_id``; a null or empty text has only that. Rows with the same doc_id
    are ordered by text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, start, part = worker_tokenizer(definition), 0, TaskContext.get().partitionId()
        for batch in batches:
            for row, bounds, data in text_slices(batch["text"]):
                ids, sizes = tokenizer(data, bounds)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                words, first, escapes = simple8b.encode(ids.astype(np.uint64))
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int64()),
                        "start": pa.array([start], pa.int64()),
                        "doc_ids": pa.array([batch["doc_id"].slice(row, len(sizes)).to_pylist()], pa.list_(pa.int64())),
                        "sizes": pa.array([sizes + 1], pa.list_(pa.int64())),
                        "words": pa.array([words.tobytes()], pa.binary()),
                        "blocks": pa.array([first.tobytes()], pa.binary()),
                        "escapes": pa.array([escapes.tobytes()], pa.binary()),
                    }
                )
                start += len(ids)

    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(width, "doc_id").sortWithinPartitions("doc_id", "text")
    schema = "part long, start long, doc_ids array<long>, sizes array<long>, words binary, blocks binary, escapes binary"
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids
    (little-endian unsigned 32-bit integers) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                parts = [np.frombuffer(row[k], t) for k, t in (("words", np.uint64), ("blocks", np.int64), ("escapes", np.uint64))]
                ids = simple8b.decode(*parts, int(sizes.sum())).astype("<u4").tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + row["offset"] + ends[:-1]),
                        pa.array(sizes),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return files.join(F.broadcast(offsets), "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
