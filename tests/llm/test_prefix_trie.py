"""The prefix trie against a dictionary of all prefixes. The turns are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from anlage.llm import centroids, prefix_trie


def _expected(turns, extra=()):
    talks = {c: [] for c in extra}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for conv, said in talks.items():
        said = tuple(x[2:] for x in sorted(said))
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append((conv, depth == len(said)))
    rows = []
    for key, found in members.items():
        below = [k for k in members if k[: len(key)] == key]
        children = [k for k in below if len(k) == len(key) + 1]
        leaves = [k for k in below if not any(len(x) > len(k) and x[: len(k)] == k for x in below)]
        saved = sum((len(members[k]) - 1) * len(k[-1][1].split()) for k in below if k)
        ends = ",".join(map(str, sorted(c for c, last in found if last)))
        parent = min(c for c, _ in members[key[:-1]]) if key else None
        rows.append((min(found)[0], len(key), parent, len(found), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _turns(seed, count):
    """Conversations with few different turns, so that they share beginnings."""
    picker = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(picker.choice([1, 2, 3, 8])):
            rows.append((conv * 700, turn, picker.choice(["user", "user", None]), picker.choice(["yes", "no no", "", None])))
    return rows


@pytest.mark.parametrize("piece", [3, 40, centroids.PIECE])
def test_trie_equals_all_prefixes(spark, piece):
    turns = _turns(piece, 120)
    turns += [(9, None, "user", "first"), (9, 3, "user", "b"), (9, 3, "user", "a"), (9, 3, "user", "a"), (None, 1, "user", "lost"), (11, None, None, None)]
    turns += [(13, k, "user", f"line {k // 2}") for k in range(150)] + [(14, k, "user", f"line {k // 2}") for k in range(90)]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, node string")
    extra = spark.createDataFrame([(9,), (5000000,), (None,), (5000000,)], "conv_id long")
    found = prefix_trie.prefix_trie(frame, extra, piece).collect()
    assert sorted(map(tuple, found), key=repr) == _expected(turns, [9, 5000000])


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(empty).count() == 0


def test_centroid_sums_equal_sums_towards_the_root():
    picker = random.Random(4)
    for size, reach in ((1, 1), (300, 1), (300, 300), (2000, 5)):
        parents = [-1 if k == 0 or picker.random() < 0.01 else picker.randrange(max(0, k - reach), k) for k in range(size)]
        values = np.array([[picker.randrange(9), 1] for _ in parents], np.int64)
        want = values.copy()
        for k in range(size - 1, 0, -1):
            if parents[k] >= 0:
                want[parents[k]] += want[k]
        assert (centroids.centroid_sums(parents, values) == want).all()
