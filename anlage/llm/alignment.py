"""Which tokens of two tokenizers cover the same text, over a whole corpus.

Both tokenizers' tokens are laid over the same bytes. Where tokens of both end,
the text can be cut; between two neighbouring cuts lies a group. Groups are found
by divide and conquer: look for a common end near the middle, then go on with both
halves; an interval without one is a group.

Neither tokenizer joins the end of a word with a blank after it, so a text is
aligned word by word, and a Python worker aligns each different word once.

``align`` gives each document its groups and the token id pairs linked in it;
``pair_counts`` tells in how many documents each pair is linked, and
``link_support`` brings these counts back to the documents.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.operators.keys import stage_table

#: Words that a Python worker remembers at once; then it starts anew.
CACHED_WORDS = 500_000
#: Pairs whose counts go to every task; more are joined by a shuffle.
SENT_PAIRS = 2_000_000
#: Characters of the texts aligned together.
SLICE = 1 << 20
#: A blank between two visible characters: both tokenizers start a token there.
CUT = re.compile(r"(?<=[!-~\w])(?= [!-~\w])")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<pair:long,links:int>>"


def shared_cuts(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places (i, j) with ``a[i - 1] == b[j - 1]``, rising, for two rising lists
    of token ends; (0, 0) comes first."""
    cuts, open_ = [(0, 0)], [(0, len(a), 0, len(b))]
    while open_:
        low, high, first, last = open_.pop()
        middle = (low + high) // 2
        for i in (*range(middle, high), *range(middle - 1, low - 1, -1)):
            j = bisect_left(b, a[i], first, last)
            if j < last and b[j] == a[i]:
                cuts.append((i + 1, j + 1))
                if low < i and first < j:
                    open_.append((low, i, first, j))
                if i + 1 < high and j + 1 < last:
                    open_.append((i + 1, high, j + 1, last))
                break
    cuts.sort()
    return cuts


def linked(a: list[int], b: list[int], a_ends: list[int], b_ends: list[int]) -> list[int]:
    """A pair for all tokens that share a byte: the first id times 2^32 plus the second."""
    i = j = 0
    pairs = []
    while i < len(a) and j < len(b):
        pairs.append(a[i] << 32 | b[j])
        ours, theirs = a_ends[i], b_ends[j]
        i += ours <= theirs
        j += theirs <= ours
    return pairs


#: A word's numbers of tokens and groups, its groups as text, and its linked pairs as
#: 64-bit integers. Plain tuples of plain values cost the garbage collector nothing.
Word = tuple[int, int, int, str, bytes]


class Aligner:
    """Aligns texts; ``a_file`` and ``b_file`` hold a byte-level tokenizer and a
    SentencePiece model, as bytes."""

    def __init__(self, a_file: bytes, b_file: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, pre_tokenizers

        self.a = Tokenizer.from_str(a_file.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b_file)
        # the byte-level alphabet: visible Latin-1 characters stand for themselves, the other bytes for 256 and on
        plain = [k for k in range(256) if chr(k) in set(pre_tokenizers.ByteLevel.alphabet())]
        byte = {chr(k): k for k in plain} | {chr(256 + n): k for n, k in enumerate(sorted(set(range(256)) - set(plain)))}
        self.a_bytes = {i: bytes(byte[c] for c in token) for token, i in self.a.get_vocab(with_added_tokens=False).items() if set(token) <= byte.keys()}
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.b_bytes = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces}
        if any(" " in self.b_bytes[i].decode("latin-1").lstrip(" ") for i, _ in pieces):
            raise ValueError("pieces that hold a blank after another character can't be aligned word by word")
        self.known: dict[str, Word | None] = {}

    def word(self, text: str, a: list[int], b: list[int]) -> Word | None:
        """One word (with its blank) aligned; None if its tokens don't give its bytes."""
        ours, theirs, whole = [self.a_bytes.get(i, b"") for i in a], [self.b_bytes[i] for i in b], text.encode()
        if b"".join(ours) != whole or b"".join(theirs) != whole:
            return None
        a_ends, b_ends = list(accumulate(map(len, ours))), list(accumulate(map(len, theirs)))
        cuts, a_text, b_text = shared_cuts(a_ends, b_ends), list(map(str, a)), list(map(str, b))
        groups = [f"{','.join(a_text[i:k])}|{','.join(b_text[j:n])}" for (i, j), (k, n) in pairwise(cuts)]
        return len(a), len(b), len(groups), ";".join(groups), array("q", linked(a, b, a_ends, b_ends)).tobytes()

    def learn(self, words: list[str]) -> None:
        """Align the words not seen so far; all begin with a blank, which ``b`` adds itself."""
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, list(dict.fromkeys(words))
        found = zip(new, self.a.encode_batch_fast(new, add_special_tokens=False), self.b.encode([w[1:] for w in new], num_threads=1))
        self.known.update((w, self.word(w, a.ids, b)) for w, a, b in found)

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """Tokens, groups and links of each text, the groups' hash, and its different pairs with their links."""
        split = [CUT.split(" " + t) if t else [] for t in texts]
        self.learn([w for words in split for w in words])
        nothing = np.zeros(0, np.int64)
        for words in split:
            known = [self.known[w] for w in words]
            if not known or None in known:
                yield 0, 0, 0, 0, "", nothing, nothing
                continue
            n_a, n_b, n_groups, groups, links = zip(*known)
            pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            yield sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), hashlib.sha256(";".join(groups).encode()).hexdigest(), pairs, times


@cache
def worker_aligner(a_file: bytes, b_file: bytes) -> Aligner:
    """The aligner that all tasks of one Python worker share, with its words."""
    return Aligner(a_file, b_file)


def align(docs: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """Align every text of ``docs`` (``doc_id``, ``text``).

    The first tokenizer gets the text with a blank before it, the second adds that
    blank itself. Returns one row per document: doc_id, the numbers of tokens,
    groups and links, ``groups`` (SHA-256 of the groups' ids) and ``pairs``: each
    linked pair of ids (the first one's times 2^32 plus the second one's) with its
    number of links. A null or empty text, or one that the tokens don't give back
    byte by byte, has zeros, an empty ``groups`` and no pairs. Repeated rows are
    aligned one by one; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(a_file, b_file)
        for batch in batches:
            sizes = np.array([0 if n is None else n for n in pc.utf8_length(batch["text"]).to_pylist()], np.int64)
            shares = (np.cumsum(sizes) - sizes) // SLICE
            bounds = [*np.unique(shares, return_index=True)[1].tolist(), len(sizes)]
            for start, end in zip(bounds, bounds[1:]):
                found = list(zip(*aligner(batch["text"].slice(start, end - start).to_pylist())))
                ends = np.cumsum([0, *map(len, found[5])])
                entries = pa.StructArray.from_arrays([pa.array(np.concatenate(found[5])), pa.array(np.concatenate(found[6]), pa.int32())], ["pair", "links"])
                columns = [batch["doc_id"].slice(start, end - start), *[pa.array(x, pa.int64()) for x in found[:4]], pa.array(found[4], pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``docs`` (documents with that link) and ``best``: whether no other
    pair with the same first id is in more documents."""
    counts = aligned.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.count("pair").alias("docs"))
    counts = counts.withColumn("a", F.shiftright("pair", 32))
    top = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(top, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def link_support(docs: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """``align`` with the corpus' view of each document's links: ``n_best``, those
    whose pair is the commonest for its first id, and ``count_sum``, the documents
    that hold each link's pair, summed over the links."""
    aligned = stage_table(align(docs, a_file, b_file).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stage_table(pair_counts(aligned), "pair-counts")
    each = aligned.select("row", F.explode("pairs").alias("p")).select("row", "p.*").join(F.broadcast(counts) if counts.count() <= SENT_PAIRS else counts, "pair")
    sums = each.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("docs")).alias("count_sum"))
    none = {"n_best": 0, "count_sum": 0}
    return aligned.drop("pairs").join(sums, "row", "left").drop("row").fillna(none)
