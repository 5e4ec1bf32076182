"""The expression summary: grain rows of both branches, assay attributes,
flags and gap-free keys.

Columns, in order: ``_expression_key, _assay_key, _refs_key, _assaytype_key,
_genotype_key, _marker_key, _emapa_term_key, _celltype_term_key, _stage_key,
_specimen_key, _gellane_key, resultnote, expressed, strength, age, agemin,
agemax, isrecombinase, isforgxd, hasimage, creation_date, modification_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anlage.functions.columns import assay_bucket, is_for_gxd, is_recombinase, missing_age_as
from anlage.operators.grains import (
    BUCKET,
    GEL_BRANCH,
    INSITU_BRANCH,
    INSITU_GRAIN,
    by_bucket,
    gel_assays,
    gel_grains,
    insitu_grains,
    placed_results,
)
from anlage.operators.keys import dense_keys, stage_table
from anlage.operators.observations import assay_types, growing, pane_usability, summarized_specimens, with_driver_flag
from anlage.rules import DEFAULT_RULES, Rules
from anlage.sources.catalog import Sources

SUMMARY_COLUMNS = [
    "_expression_key",
    "_assay_key",
    "_refs_key",
    "_assaytype_key",
    "_genotype_key",
    "_marker_key",
    "_emapa_term_key",
    "_celltype_term_key",
    "_stage_key",
    "_specimen_key",
    "_gellane_key",
    "resultnote",
    "expressed",
    "strength",
    "age",
    "agemin",
    "agemax",
    "isrecombinase",
    "isforgxd",
    "hasimage",
    "creation_date",
    "modification_date",
]

# The summary's unique grain: a sample (specimen or lane), structure, stage, cell type.
GRAIN = ["_specimen_key", "_gellane_key", "_emapa_term_key", "_stage_key", "_celltype_term_key"]

# Position of a row among those of its bucket and branch, in the numbering order.
PLACE = "_place"

SUMMARY_DDL = (
    "_expression_key BIGINT, _assay_key BIGINT, _refs_key BIGINT, _assaytype_key BIGINT, "
    "_genotype_key BIGINT, _marker_key BIGINT, _emapa_term_key BIGINT, _celltype_term_key BIGINT, "
    "_stage_key BIGINT, _specimen_key BIGINT, _gellane_key BIGINT, resultnote STRING, expressed INT, "
    "strength STRING, age STRING, agemin DOUBLE, agemax DOUBLE, isrecombinase INT, isforgxd INT, "
    "hasimage INT, creation_date DATE, modification_date DATE"
)


def run_date_column(run_date: dt.date | None) -> Column:
    """The audit date stamped on every row: a fixed date, or today's date."""
    return F.lit(run_date) if run_date is not None else F.current_date()


def branch_routing(keys: DataFrame, src: Sources) -> DataFrame:
    """Which branch a refresh recomputes for each distinct non-null assay key.

    Gel when the assay's type has a non-zero gel flag; in-situ otherwise,
    including unknown assays, NULL types and types missing from the type
    table. ``known`` tells whether the assay still exists.
    """
    wanted = keys.select("_assay_key").where(F.col("_assay_key").isNotNull()).distinct()
    assays = src.gxd_assay.select("_assay_key", "_assaytype_key").withColumn("_known", F.lit(1))
    routed = wanted.join(growing(assays), "_assay_key", "left").join(
        assay_types(src).select("_assaytype_key", "isgelassay"), "_assaytype_key", "left"
    )
    is_gel = F.coalesce(F.col("isgelassay"), F.lit(0)) != 0
    return routed.select(
        "_assay_key",
        F.coalesce(F.col("_known"), F.lit(0)).alias("known"),
        F.when(is_gel, F.lit("gel")).otherwise(F.lit("insitu")).alias("branch"),
        F.when(is_gel, F.lit(GEL_BRANCH)).otherwise(F.lit(INSITU_BRANCH)).alias("_branch"),
    )


def assay_attributes(src: Sources) -> DataFrame:
    """Publication, type and gene of each assay, and whether its own pane is usable."""
    usable = pane_usability(src).where("usable = 1").select("_imagepane_key", "usable").distinct()
    return src.gxd_assay.select("_assay_key", "_refs_key", "_assaytype_key", "_marker_key", "_imagepane_key").join(
        growing(usable), "_imagepane_key", "left"
    ).select("_assay_key", "_refs_key", "_assaytype_key", "_marker_key", F.coalesce("usable", F.lit(0)).alias("pane_usable"))


def summary_order(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Numbering order: bucket, in-situ before gel, assay, sample, structure,
    stage, cell type (NULL first)."""
    return [
        assay_bucket(F.col("_assay_key"), rules).asc(),
        F.col("_branch").asc(),
        F.col("_assay_key").asc(),
        F.coalesce(F.col("_specimen_key"), F.col("_gellane_key")).asc(),
        F.col("_emapa_term_key").asc_nulls_first(),
        F.col("_stage_key").asc_nulls_first(),
        F.col("_celltype_term_key").asc_nulls_first(),
    ]


def _places(*order: str) -> Column:
    return F.row_number().over(Window.partitionBy(BUCKET).orderBy(*order)).alias(PLACE)


def _insitu_rows(src: Sources, gel: Sources | None, rules: Rules) -> DataFrame:
    """In-situ rows with their attributes. An assay that has gel rows too, by the
    sources ``gel``, takes the image flag of its own pane."""
    assays = assay_attributes(src)
    if gel is None:
        assays = assays.withColumn("_gel", F.lit(None).cast("int"))
    else:
        assays = assays.join(growing(gel_assays(gel, rules).withColumn("_gel", F.lit(1))), "_assay_key", "left")
    samples = src.gxd_specimen.select("_specimen_key", "_assay_key", "_genotype_key", "age", "agemin", "agemax")
    grains = insitu_grains(src, rules, with_driver_flag(samples, src, rules).join(growing(assays), "_assay_key"))
    image = F.coalesce(F.max("_imaged").over(Window.partitionBy(BUCKET, "_assay_key")), F.lit(0))
    return grains.select("*", _places("_assay_key", *INSITU_GRAIN)).withColumn("_imaged", image).withColumns(
        {
            "_branch": F.lit(INSITU_BRANCH),
            "_gellane_key": F.lit(None).cast("long"),
            "hasimage": F.when(F.col("_gel") == 1, F.col("pane_usable")).otherwise(F.col("_imaged")),
        }
    )


def _gel_rows(src: Sources, rules: Rules) -> DataFrame:
    """Gel rows with their attributes."""
    grains = by_bucket(gel_grains(src, rules).join(growing(assay_attributes(src)), "_assay_key"), rules)
    return grains.select("*", _places("_assay_key", "_gellane_key", "_emapa_term_key", "_stage_key")).withColumns(
        {
            "_branch": F.lit(GEL_BRANCH),
            "_specimen_key": F.lit(None).cast("long"),
            "_celltype_term_key": F.lit(None).cast("long"),
            "resultnote": F.lit(None).cast("string"),
            "has_driver": F.lit(False),
            "hasimage": F.col("pane_usable"),
        }
    )


def summary_rows(
    src: Sources,
    rules: Rules = DEFAULT_RULES,
    run_date: dt.date | None = None,
    routing: DataFrame | None = None,
    buckets: bool = False,
) -> DataFrame:
    """Summary rows without keys; ``_branch`` and ``_place`` are kept for numbering.

    With ``buckets`` the rows also have ``_bucket``, by which they are partitioned: rows
    of an assay or sample can be grouped without a shuffle if it is among the keys.

    ``routing`` (``_assay_key, _branch``) keeps only the named branch of each
    listed assay, as a refresh does; the image flag then comes from that
    branch alone.

    Nothing is written on the way, so columns that the caller leaves out are neither
    read nor shuffled. Callers that read the rows more than once store them first.
    """

    def routed(branch: int) -> Sources:
        if routing is None:
            return src
        named = routing.where(F.col("_branch") == branch).select("_assay_key")
        return src.with_tables(gxd_assay=src.gxd_assay.join(growing(named), "_assay_key", "left_semi").select(*src.gxd_assay.columns))

    stamp = run_date_column(run_date)
    is_specimen = F.col("_branch") == INSITU_BRANCH

    def finished(joined: DataFrame) -> DataFrame:
        return joined.select(
            *([BUCKET] if buckets else []),
            "_branch",
            PLACE,
            "_assay_key",
            "_refs_key",
            "_assaytype_key",
            "_genotype_key",
            "_marker_key",
            "_emapa_term_key",
            "_celltype_term_key",
            "_stage_key",
            "_specimen_key",
            "_gellane_key",
            "resultnote",
            F.col("expressed").cast("int").alias("expressed"),
            "strength",
            "age",
            missing_age_as(F.col("agemin"), rules).alias("agemin"),
            missing_age_as(F.col("agemax"), rules).alias("agemax"),
            is_recombinase(F.col("_assaytype_key"), is_specimen, F.col("has_driver"), rules).alias("isrecombinase"),
            is_for_gxd(F.col("_assaytype_key"), rules).alias("isforgxd"),
            F.col("hasimage").cast("int").alias("hasimage"),
            stamp.alias("creation_date"),
            stamp.alias("modification_date"),
        )

    insitu = _insitu_rows(routed(INSITU_BRANCH), src if routing is None else None, rules)
    return finished(insitu).unionByName(finished(_gel_rows(routed(GEL_BRANCH), rules)))


def number_rows(rows: DataFrame, rules: Rules = DEFAULT_RULES, start: int | Column = 1) -> DataFrame:
    """Key summary rows from ``start`` in the numbering order; drops ``_branch``.

    ``rows`` are a stored copy of rows of ``summary_rows``, so they are cheap to read
    twice. Whole buckets still have ``_place``: a key is then the number of rows in the
    buckets and branches before, plus the place, and the rows are not shuffled again.
    Rows picked from them come without ``_place`` and are sorted.
    """
    if PLACE not in rows.columns:
        return dense_keys(rows, summary_order(rules), key="_expression_key", start=start, stage_input=False).select(*SUMMARY_COLUMNS)
    group = [BUCKET, "_branch"]
    kept = [c for c in SUMMARY_COLUMNS if c == "_expression_key" or c in rows.columns]
    rows = rows.withColumn(BUCKET, assay_bucket(F.col("_assay_key"), rules))
    # two rows per thousand assay keys at most
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group, F.coalesce(before, F.lit(0)).alias("_before"))
    first = start if isinstance(start, Column) else F.lit(start)
    key = F.col("_before") + F.col(PLACE) - 1 + first.cast("long")
    return rows.join(F.broadcast(offsets), group).withColumn("_expression_key", key.cast("long")).select(*kept)


def build_summary(
    src: Sources, rules: Rules = DEFAULT_RULES, run_date: dt.date | None = None, columns: list[str] | None = None
) -> DataFrame:
    """The full expression summary: both branches for every assay, keyed 1..N.

    The rows are stored once under the checkpoint folder, to be counted and then
    numbered. ``columns`` names those that the caller reads, by default all; the key
    and the assay always come with them.
    """
    rows = summary_rows(src, rules, run_date)
    if columns is not None:
        rows = rows.select("_branch", PLACE, *[c for c in SUMMARY_COLUMNS if c in columns or c == "_assay_key"])
    return number_rows(stage_table(rows, "summary-rows"), rules)


def assay_has_image(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per summarized assay: the gel flag (its own pane is usable), the in-situ
    flag (a contributing result lists a usable pane) and the decided
    ``hasimage`` - the gel flag when the assay has gel rows, else in-situ."""
    insitu = placed_results(src, summarized_specimens(src)).groupBy("_assay_key").agg(F.coalesce(F.max("_imaged"), F.lit(0)).alias("insitu_flag"))
    gel = gel_assays(src, rules).join(growing(assay_attributes(src)), "_assay_key").select("_assay_key", F.col("pane_usable").alias("gel_flag"))
    return insitu.join(growing(gel), "_assay_key", "full_outer").select(
        "_assay_key",
        F.col("gel_flag").cast("int").alias("gel_flag"),
        F.col("insitu_flag").cast("int").alias("insitu_flag"),
        F.coalesce("gel_flag", "insitu_flag").cast("int").alias("hasimage"),
    )


ASSAY_BRANCH_ROUTING_SQL = """
SELECT k._assay_key, CAST(CASE WHEN a._assay_key IS NULL THEN 0 ELSE 1 END AS INTEGER) AS known,
       CASE WHEN coalesce(t.isgelassay, 0) <> 0 THEN 'gel' ELSE 'insitu' END AS branch
FROM (SELECT DISTINCT _assay_key FROM assay_changes WHERE _assay_key IS NOT NULL) k
LEFT JOIN gxd_assay a ON a._assay_key = k._assay_key
LEFT JOIN gxd_assaytype t ON t._assaytype_key = a._assaytype_key
"""


def _assay_has_image_sql() -> str:
    from anlage.operators.sql import over_summary

    return over_summary("""
SELECT x._assay_key,
       CASE WHEN x.gel_rows > 0 THEN
            CASE WHEN p._imagepane_key IS NOT NULL AND p._imagepane_key <> 0 AND p._image_key <> 0
                      AND p.xdim <> 0 THEN 1 ELSE 0 END END AS gel_flag,
       CASE WHEN x.insitu_rows > 0 THEN
            CASE WHEN EXISTS (
                SELECT 1 FROM gxd_specimen sp
                JOIN gxd_insituresult r ON r._specimen_key = sp._specimen_key
                JOIN voc_term t ON t._term_key = r._strength_key
                WHERE sp._assay_key = x._assay_key
                  AND EXISTS (SELECT 1 FROM gxd_isresultstructure l WHERE l._result_key = r._result_key)
                  AND EXISTS (SELECT 1 FROM img_imagepane ip
                              WHERE list_contains(r.imagepane_keys, ip._imagepane_key)
                                AND ip._imagepane_key <> 0 AND ip._image_key <> 0 AND ip.xdim <> 0))
                 THEN 1 ELSE 0 END END AS insitu_flag,
       x.hasimage
FROM (SELECT _assay_key, count(_specimen_key) AS insitu_rows, count(_gellane_key) AS gel_rows,
             max(hasimage) AS hasimage FROM s GROUP BY _assay_key) x
JOIN gxd_assay a ON a._assay_key = x._assay_key
LEFT JOIN img_imagepane p ON p._imagepane_key = a._imagepane_key
""")


ASSAY_HAS_IMAGE_SQL = _assay_has_image_sql()


def summary_without_keys(
    src: Sources, rules: Rules = DEFAULT_RULES, run_date: dt.date | None = None
) -> DataFrame:
    """The summary's columns with ``_expression_key`` left NULL.

    For reports that never read the key: they skip the numbering pass (its
    staging writes and range shuffle) and read the same rows otherwise. ``_bucket``
    follows the summary's columns.
    """
    rows = summary_rows(src, rules, run_date, buckets=True)
    return rows.select(F.lit(None).cast("long").alias("_expression_key"), *SUMMARY_COLUMNS[1:], BUCKET)
