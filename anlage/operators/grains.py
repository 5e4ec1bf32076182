"""Collapse observations to the summary grain.

The in-situ grain is (specimen, structure, stage, cell type); the gel grain
is (sample lane, structure, stage). Both compute:

* ``expressed`` - 1 when any strength term is not a negative term;
* ``strength`` - the distinct terms, comma-joined, ordered by the lowest
  observation key that carries each;
* for in-situ, the note of the grain's lowest result and whether any of its
  results lists a usable image pane.

In-situ observations meet once, in the partition of their assay's bucket. One sort
by assay, specimen, structure, stage, cell type and result then serves every window
there: a grain's rows stand together in the order of their results, and so do an
assay's. Gel bands collapse per lane first, by a hash aggregate per (lane, term).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anlage.functions.columns import assay_bucket, expressed_flag, trimmed_note
from anlage.operators.observations import (
    gel_sample_lanes,
    growing,
    known_bands,
    result_image_flags,
    strength_terms,
    summarized_specimens,
)
from anlage.rules import DEFAULT_RULES, Rules
from anlage.sources.catalog import Sources

INSITU_GRAIN = ["_specimen_key", "_emapa_term_key", "_stage_key", "_celltype_term_key"]
GEL_GRAIN = ["_gellane_key", "_emapa_term_key", "_stage_key"]
SAMPLE_ATTRIBUTES = ["_assay_key", "_genotype_key", "age", "agemin", "agemax"]

# The assay-key bucket, which decides the partition of all rows of an assay.
BUCKET = "_bucket"

INSITU_BRANCH = 0
GEL_BRANCH = 1


def by_bucket(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``rows`` with ``_bucket``, all rows of a bucket in one partition.

    Windows whose partitions begin with the bucket then need no further shuffle.
    """
    return rows.withColumn(BUCKET, assay_bucket(F.col("_assay_key"), rules)).repartition(BUCKET)


def collapse_terms(per_term: DataFrame, grain: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per grain from rows of (grain, ``strength``, ``_first_key``).

    ``expressed`` is 1 when any term is not negative; ``strength`` joins the
    non-null terms in ``_first_key`` order (NULL when none);
    ``_first_key`` becomes the grain's least key. Other columns are taken from the grain's first row,
    so they must depend on the grain alone.
    """
    ordered = Window.partitionBy(*grain).orderBy("_first_key")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    joined = F.array_join(F.collect_list("strength").over(whole), ",")
    finished = {
        "expressed": F.max(expressed_flag(F.col("strength"), rules)).over(whole),
        "strength": F.when(joined == "", F.lit(None).cast("string")).otherwise(joined),
    }
    return (
        per_term.withColumn("_term_rank", F.row_number().over(ordered))
        .withColumns(finished)
        .where(F.col("_term_rank") == 1)
        .drop("_term_rank")
    )


def placed_results(src: Sources, specimens: DataFrame) -> DataFrame:
    """One row per in-situ result of known strength x structure link, with the columns
    of its row in ``specimens`` and, in ``_imaged``, 1 if it lists a usable pane.

    Keys alone are shuffled to look up a result's specimen, so its note and cell types
    are not shuffled for that.
    """
    owned = src.gxd_insituresult.select("_result_key", "_specimen_key").join(growing(specimens), "_specimen_key")
    results = src.gxd_insituresult.select("_result_key", "_strength_key", "resultnote", "celltype_keys").join(strength_terms(src), "_strength_key")
    links = src.gxd_isresultstructure.select("_result_key", "_emapa_term_key", "_stage_key")
    imaged = result_image_flags(src.gxd_insituresult, src).withColumn("_imaged", F.lit(1))
    placed = results.drop("_strength_key").join(growing(owned), "_result_key").join(growing(links), "_result_key")
    return placed.join(growing(imaged), "_result_key", "left")


def insitu_grains(src: Sources, rules: Rules = DEFAULT_RULES, specimens: DataFrame | None = None) -> DataFrame:
    """In-situ grains of existing assays: expression, strengths, note and image flag.

    ``specimens``, one row per specimen of an existing assay, adds its other columns.
    These rows go straight to the partition of their assay's bucket, beside the
    observations. Each stands before its specimen's observations and fills them there,
    so no copy of them is shuffled. Cell types are unfolded after the shuffle.
    """
    placed = placed_results(src, summarized_specimens(src))
    attributes = []
    if specimens is not None:
        attributes = [c for c in specimens.columns if c not in ("_specimen_key", "_assay_key")]
        placed = placed.unionByName(specimens, allowMissingColumns=True)
    observations = by_bucket(placed, rules).withColumn("_celltype_term_key", F.explode_outer(F.array_distinct("celltype_keys")))
    if attributes:
        # only the specimens' own rows have no result, and NULL comes first
        begun = Window.partitionBy(BUCKET, "_assay_key", "_specimen_key").orderBy(*INSITU_GRAIN[1:], "_result_key")
        own = begun.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        observations = observations.withColumns({c: F.first(c).over(own) for c in attributes}).where(F.col("_result_key").isNotNull())
    ordered = Window.partitionBy(BUCKET, "_assay_key", *INSITU_GRAIN).orderBy("_result_key")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    finished = {
        "expressed": F.max(expressed_flag(F.col("strength"), rules)).over(whole),
        "_strengths": F.collect_list("strength").over(whole),
        "_imaged": F.max("_imaged").over(whole),
        "_rank": F.row_number().over(ordered),
    }
    joined = F.array_join(F.array_distinct("_strengths"), ",")
    return observations.withColumns(finished).where(F.col("_rank") == 1).select(
        BUCKET,
        "_assay_key",
        *INSITU_GRAIN,
        trimmed_note(F.col("resultnote")).alias("resultnote"),
        "expressed",
        F.when(joined != "", joined).alias("strength"),
        "_imaged",
        *attributes,
    )


def lane_expression(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per sample lane with a known band: expressed flag and ordered strengths."""
    bands = known_bands(src).join(growing(gel_sample_lanes(src, rules)), "_gellane_key")
    # lane attributes depend on the lane alone: grouping keys, not aggregates
    keys = ["_gellane_key"] + SAMPLE_ATTRIBUTES
    per_term = bands.groupBy(*keys, "strength").agg(F.min("_gelband_key").alias("_first_key"))
    return collapse_terms(per_term, ["_gellane_key"], rules).drop("_first_key")


def gel_grains(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gel grains with the lane's attributes: each distinct structure link of a sample
    lane takes the lane's band summary. Bands and links meet once per lane, not per pair."""
    links = src.gxd_gellanestructure.select("_gellane_key", "_emapa_term_key", "_stage_key")
    return lane_expression(src, rules).join(growing(links), "_gellane_key").dropDuplicates(GEL_GRAIN)


def gel_assays(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The distinct assays that have gel grains."""
    lanes = gel_sample_lanes(src, rules).select("_gellane_key", "_assay_key")
    banded = lanes.join(growing(known_bands(src).select("_gellane_key")), "_gellane_key", "left_semi")
    return banded.join(growing(src.gxd_gellanestructure), "_gellane_key", "left_semi").select("_assay_key").distinct()


def insitu_grain_expression(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per specimen, structure, stage and cell type: expressed and strengths."""
    return insitu_grains(src, rules).select(
        "_assay_key", "_specimen_key", "_emapa_term_key", "_stage_key", "_celltype_term_key", "expressed", "strength"
    )


def insitu_grain_notes(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per in-situ grain: the trimmed note of its lowest contributing result."""
    return insitu_grains(src, rules).select(*INSITU_GRAIN, "resultnote")


def gel_grain_expression(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per sample lane, structure and stage: expressed and band strengths."""
    return gel_grains(src, rules).select(
        "_assay_key", "_gellane_key", "_emapa_term_key", "_stage_key", "expressed", "strength"
    )


def _grain_sql(body: str) -> str:
    from anlage.operators.sql import over_summary

    return over_summary(body)


INSITU_GRAIN_EXPRESSION_SQL = _grain_sql("""
SELECT _assay_key, _specimen_key, _emapa_term_key, _stage_key, _celltype_term_key, expressed, strength
FROM s WHERE _specimen_key IS NOT NULL
""")

INSITU_GRAIN_NOTES_SQL = _grain_sql("""
SELECT _specimen_key, _emapa_term_key, _stage_key, _celltype_term_key, resultnote
FROM s WHERE _specimen_key IS NOT NULL
""")

GEL_GRAIN_EXPRESSION_SQL = _grain_sql("""
SELECT _assay_key, _gellane_key, _emapa_term_key, _stage_key, expressed, strength
FROM s WHERE _gellane_key IS NOT NULL
""")

INSITU_GRAIN_EXPRESSION_KEY_RANGE_SQL = _grain_sql("""
SELECT _assay_key, _specimen_key, _emapa_term_key, _stage_key, _celltype_term_key, expressed, strength
FROM s WHERE _specimen_key IS NOT NULL AND _assay_key >= 1000000 AND _assay_key < 1001000
""")
