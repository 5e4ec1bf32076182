import os

import pytest
from pyspark.sql import functions as F

from anlage.plans.snapshot import snapshot_sources
from anlage.sources.catalog import SchemaMismatch, load_sources, read_table, table_path


def _copy(spark, data_dir, workdir, **changed):
    """The smallest source tables, with some of them changed."""
    for name in [f[:-8] for f in os.listdir(f"{data_dir}/sf0.001") if f.startswith(("gxd_", "img_", "voc_term."))]:
        table = read_table(spark, f"{data_dir}/sf0.001", name)
        changed.get(name, lambda t: t)(table).write.parquet(table_path(workdir, name))
    return workdir


def test_changed_files_fail_by_name_and_sound_ones_load(spark, data_dir, workdir):
    root = _copy(
        spark,
        data_dir,
        f"{workdir}/src",
        gxd_assay=lambda t: t.withColumnRenamed("_marker_key", "_gene_key"),
        gxd_gelband=lambda t: t.withColumn("bandsize", F.col("bandsize").cast("string")),
    )
    with pytest.raises(SchemaMismatch, match="gxd_assay"):
        load_sources(spark, root)
    with pytest.raises(SchemaMismatch, match="gxd_assay.*gxd_gelband"):
        snapshot_sources(spark, root, f"{workdir}/snap", ["gxd_assay", "gxd_gelband", "gxd_specimen"])
    assert os.path.isdir(f"{workdir}/snap/gxd_specimen/data")


def test_rows_without_a_key_are_quarantined(spark, data_dir, workdir):
    root = _copy(spark, data_dir, f"{workdir}/src", gxd_gelband=lambda t: t.union(t.limit(2).withColumn("_gelband_key", F.lit(None).cast("long"))))
    row = snapshot_sources(spark, root, f"{workdir}/snap", ["gxd_gelband"]).first()
    assert row["rows_rejected"] == 2 and row["rows_kept"] == row["rows_read"] - 2
    assert spark.read.parquet(f"{workdir}/snap/_quarantine/gxd_gelband/*").count() == 2
