"""The summary check fails a job on a broken summary and passes a sound one."""

import pytest

from anlage.operators.reports import summary_grain_check
from anlage.operators.summary import SUMMARY_DDL


def _summary(spark, rows):
    # (key, specimen, lane, structure, expressed); every other column is filler
    full = [
        (key, 1, 1, 1, 1, 1, structure, None, 5, specimen, lane, None, expressed, "Present", "e10", 1.0, 2.0, 0, 1, 0,
         None, None)
        for key, specimen, lane, structure, expressed in rows
    ]
    return spark.createDataFrame(full, SUMMARY_DDL)


def test_sound_summary_passes(spark):
    row = summary_grain_check(_summary(spark, [(1, 10, None, 7, 1), (2, None, 10, 7, 0)])).first()
    assert (row["rows"], row["distinct_grains"], row["min_key"], row["max_key"], row["bad_flags"]) == (2, 2, 1, 2, 0)


def test_empty_summary_passes(spark):
    assert summary_grain_check(_summary(spark, [])).first()["rows"] == 0


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 10, None, 7, 1), (2, 10, None, 7, 1)],  # repeated grain
        [(1, 10, None, 7, 1), (3, 11, None, 7, 1)],  # gap in the keys
        [(1, 10, None, 7, 2)],  # flag outside 0/1
        [(1, 10, 10, 7, 1)],  # both a specimen and a lane
    ],
)
def test_broken_summary_fails(spark, rows):
    with pytest.raises(Exception, match="failed its grain"):
        summary_grain_check(_summary(spark, rows)).collect()
    assert summary_grain_check(_summary(spark, rows), fail=False).count() == 1
