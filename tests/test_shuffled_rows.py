"""What the summary, the sample scores and the reports on them shuffle, and that they count right.

All rows are made up for the tests.
"""

import re

from anlage.operators import reports
from anlage.operators.scores import sample_scores
from anlage.operators.summary import summary_without_keys
from tests.golden import golden_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_growing_tables_are_not_broadcast(spark):
    src = golden_sources(spark)
    for rows in (summary_without_keys(src), sample_scores(src)):
        joined = re.findall(r"BroadcastHashJoin \[(\w+)#", _plan(rows))
        assert set(joined) <= {"_strength_key", "_gelcontrol_key"}


def test_observations_are_shuffled_without_what_their_specimen_tells(spark):
    moved = re.findall(r"Exchange hashpartitioning\(_result_key[^\n]*\n([^\n]*)", _plan(summary_without_keys(golden_sources(spark))))
    assert any("resultnote#" in columns for columns in moved)
    assert not any("age#" in columns for columns in moved)


def _read_once(df) -> bool:
    return _plan(df).count("Scan ExistingRDD") == 1


def test_samples_per_genotype_are_counted_in_one_pass(spark):
    s = spark.createDataFrame(
        [(1, 1, None, 1), (1, 1, None, 0), (1, None, 1, 0), (None, 2, None, 0), (None, 2, None, 0)],
        "_genotype_key long, _specimen_key long, _gellane_key long, expressed int",
    )
    counts = reports.genotype_expression_summary(s)
    assert _read_once(counts)
    assert {tuple(r) for r in counts.collect()} == {(1, 2, 1, 3), (None, 1, 0, 2)}


def test_recombinase_activity_is_counted_in_one_pass(spark):
    s = spark.createDataFrame(
        [(5, 1, 1, 1), (5, 1, 0, 1), (5, 2, 0, 1), (None, 2, 1, 1), (6, 3, 1, 0)],
        "_emapa_term_key long, _assay_key long, expressed int, isrecombinase int",
    )
    counts = reports.recombinase_structure_activity(s)
    assert _read_once(counts)
    assert {tuple(r) for r in counts.collect()} == {(5, 3, 1, 2), (None, 1, 1, 1)}
