"""Mixing sources: targets against resharing step by step, and exact budgets. The rows are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from anlage.llm import mixing


def _targets(sizes, weights, share, most):
    """Deal out by weight, cap, and deal the excess out again until none is left."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    given, rest, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while rest > 1e-6 and open_:
        each, rest = rest / sum(weight[s] for s in open_), 0.0
        for s in sorted(open_, key=str):
            given[s] += each * weight[s]
            if given[s] >= most * sizes[s]:
                rest += given[s] - most * sizes[s]
                given[s] = most * sizes[s]
                open_.discard(s)
    return given


def _docs(spark, count, seed=1):
    picker = random.Random(seed)
    rows = [(k, picker.choice(["a", "a", "a", "b", "c", "Z", "é", None]), picker.choice([None, 0, 3, 50, 700])) for k in range(count)]
    rows += [(5, "a", 9)] * 40 + [(None, "b", 4), (None, None, 4), (7, "empty", 0), (8, "", 6), (9, "b", -5)]
    return rows, spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, size long, part int")


@pytest.mark.parametrize("share", [0.3, 1.5, 3.9])
def test_targets_and_budgets(spark, share):
    rows, docs = _docs(spark, 900)
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + max(size or 0, 0)
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    targets = mixing.source_targets(table, [3, 1, 2], share, 4)
    want = _targets(sizes, [3, 1, 2], share, 4)
    assert {r["source"]: r["target"] for r in targets.collect()} == pytest.approx(want)
    mixed = mixing.mix(docs, targets)
    assert mixed.count() == len(rows)
    taken = mixed.groupBy("source").agg(F.sum("taken"), F.sum("size")).collect()
    assert {r[0]: r[2] for r in taken} == sizes
    assert all(want[r[0]] - 1.01 <= r[1] <= want[r[0]] + 0.01 for r in taken)
    # whole rounds for all documents of a source, one more for some, and one of them cut
    for source, size in sizes.items():
        rounds = int(want[source] // size) if size else 0
        parts = [r for r in mixed.where(F.col("source").eqNullSafe(source) & (F.col("size") > 0)).collect() if r["taken"] % r["size"]]
        assert len(parts) <= 1
        assert mixed.where(F.col("source").eqNullSafe(source) & ~F.col("taken").between(rounds * F.col("size"), (rounds + 1) * F.col("size"))).count() == 0


def test_the_order_of_the_input_changes_nothing(spark):
    rows, docs = _docs(spark, 400, 2)
    sizes = docs.groupBy("source").agg(F.sum(F.greatest("size", F.lit(0))).alias("source_size"))
    targets = mixing.source_targets(sizes.fillna(0, ["source_size"]), [1], 0.5, 2)
    found = [sorted(map(tuple, mixing.mix(d, targets).collect()), key=repr) for d in (docs, docs.repartition(5, "size").orderBy(F.desc("doc_id")))]
    assert found[0] == found[1]
    assert mixing.mix(docs.limit(0), targets).count() == 0
