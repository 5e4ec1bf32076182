import datetime as dt

from pyspark.sql import functions as F

from anlage.operators.summary import SUMMARY_COLUMNS, build_summary
from tests.golden import EXPECTED, RUN_DATE, golden_sources, summary_tuples


def test_golden_summary(spark):
    df = build_summary(golden_sources(spark), run_date=RUN_DATE)
    assert df.columns == SUMMARY_COLUMNS
    assert summary_tuples(df) == EXPECTED
    dates = df.select("creation_date", "modification_date").distinct().collect()
    assert [tuple(r) for r in dates] == [(RUN_DATE, RUN_DATE)]


def test_input_order_and_partitioning_do_not_matter(spark):
    src = golden_sources(spark)
    shuffled = src.with_tables(
        gxd_insituresult=src.gxd_insituresult.repartition(5).orderBy(F.rand(7)),
        gxd_isresultstructure=src.gxd_isresultstructure.repartition(3),
    )
    assert summary_tuples(build_summary(shuffled, run_date=RUN_DATE)) == EXPECTED


def test_extra_image_or_driver_adds_no_row(spark):
    src = golden_sources(spark)
    more = src.with_tables(
        gxd_allelegenotype=src.gxd_allelegenotype.unionByName(
            spark.createDataFrame([(51, 74, 3, [1006])], src.gxd_allelegenotype.schema)
        )
    )
    assert summary_tuples(build_summary(more, run_date=RUN_DATE)) == EXPECTED


def test_empty_sources_give_no_rows(spark):
    src = golden_sources(spark, gxd_assay=[])
    assert build_summary(src, run_date=dt.date(2026, 1, 1)).count() == 0
