"""Whether a gene was seen expressed, per sample, structure and stage.

Most reports ask only this of the expression summary. It needs neither notes nor
images, strengths or drivers, so these tables and columns are not read, and nothing
is written on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anlage.functions.columns import expressed_flag, is_for_gxd, missing_age_as
from anlage.operators.observations import growing, sample_lanes, strength_terms
from anlage.rules import DEFAULT_RULES, Rules
from anlage.sources.catalog import Sources

SAMPLE = ["_specimen_key", "_gellane_key"]
PLACE = ["_emapa_term_key", "_stage_key"]


def sample_scores(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per sample, structure and stage of the expression summary, cell
    types pooled: ``expressed``, the sample's age bounds and genotype, and its
    assay's key, publication, type, gene and ``isforgxd``."""

    def seen(observations: DataFrame) -> DataFrame:
        known = observations.join(strength_terms(src), "_strength_key")
        return known.withColumn("expressed", expressed_flag(F.col("strength"), rules)).drop("_strength_key", "strength")

    # the attributes of a sample's assay come with the sample, so that the rows, which
    # are many more, are shuffled by sample alone
    assays = src.gxd_assay.select("_assay_key", "_refs_key", "_assaytype_key", "_marker_key", is_for_gxd(F.col("_assaytype_key"), rules).alias("isforgxd"))
    bounds = {c: missing_age_as(F.col(c), rules) for c in ("agemin", "agemax")}

    def about(samples: DataFrame, key: str) -> DataFrame:
        return samples.select(key, "_assay_key", "_genotype_key", "agemin", "agemax").withColumns(bounds).join(growing(assays), "_assay_key")

    best = F.max("expressed").alias("expressed")
    ranked = Window.partitionBy("_specimen_key", *PLACE).orderBy(F.desc("expressed"))
    results = seen(src.gxd_insituresult.select("_result_key", "_specimen_key", "_strength_key"))
    placed = results.join(growing(src.gxd_isresultstructure.select("_result_key", *PLACE)), "_result_key")
    # one sort by specimen serves the pooling and the join with the specimens
    insitu = placed.repartition("_specimen_key").withColumn("_rank", F.row_number().over(ranked)).where("_rank = 1").select("_specimen_key", *PLACE, "expressed")
    lanes = seen(src.gxd_gelband.select("_gellane_key", "_strength_key")).groupBy("_gellane_key").agg(best)
    gel = lanes.join(growing(src.gxd_gellanestructure.select("_gellane_key", *PLACE).distinct()), "_gellane_key")
    nothing = F.lit(None).cast("long")
    return insitu.join(growing(about(src.gxd_specimen, "_specimen_key")), "_specimen_key").withColumn("_gellane_key", nothing).unionByName(
        gel.join(growing(about(sample_lanes(src, rules), "_gellane_key")), "_gellane_key").withColumn("_specimen_key", nothing)
    )
