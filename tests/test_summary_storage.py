"""What the summary writes on its way, and that stored places number its rows."""

from pyspark.sql import functions as F

from anlage.operators.keys import stage_table
from anlage.operators.summary import PLACE, build_summary, number_rows, summary_rows, summary_without_keys
from anlage.session import checkpoint_root
from anlage.sinks.tables import _Files
from tests.golden import RUN_DATE, golden_sources


def _stored(spark) -> set[str]:
    root = f"{checkpoint_root(spark)}/anlage"
    files = _Files(spark, root)
    return {f"{purpose}/{run}" for purpose in files.children(root) for run in files.children(f"{root}/{purpose}")}


def test_a_keyed_build_stores_its_rows_once_and_a_report_stores_none(spark):
    src = golden_sources(spark)
    before = _stored(spark)
    assert summary_without_keys(src).groupBy("_assay_key").count().count() > 0
    assert _stored(spark) == before
    assert build_summary(src, run_date=RUN_DATE).count() > 0
    assert len(_stored(spark) - before) == 1


def test_places_and_a_full_sort_give_the_same_keys(spark):
    rows = stage_table(summary_rows(golden_sources(spark), run_date=RUN_DATE), "summary-rows")
    by_place, by_sort = number_rows(rows, start=5), number_rows(rows.drop(PLACE), start=5)
    assert by_place.exceptAll(by_sort).count() == 0 == by_sort.exceptAll(by_place).count()
    assert by_place.agg(F.min("_expression_key")).first()[0] == 5


def test_a_build_of_some_columns_keeps_the_keys(spark):
    src = golden_sources(spark)
    some = build_summary(src, columns=["expressed"])
    assert some.columns == ["_expression_key", "_assay_key", "expressed"]
    assert sorted(some.collect()) == sorted(build_summary(src).select(*some.columns).collect())
