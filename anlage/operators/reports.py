"""Reports over a built expression summary ``s``.

A sample is a specimen or a gel lane, kept apart even when keys coincide:
every per-sample count groups on both ``_specimen_key`` and ``_gellane_key``
(exactly one is set). Distinct counts run in two phases - first to one row
per (group, member), then count - so each phase has a partial aggregate
and a hot group such as the whole-embryo structure collapses map-side.
Grouping keeps NULL as its own group; distinct counts skip NULL members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anlage.functions.columns import assay_bucket
from anlage.operators.grains import BUCKET
from anlage.operators.sql import over_summary
from anlage.rules import DEFAULT_RULES, Rules
from anlage.sources.catalog import Sources

SAMPLE = ["_specimen_key", "_gellane_key"]


def _sample(s: DataFrame) -> list[str]:
    """What tells samples apart. Rows that come partitioned by ``_bucket`` name it too, as a
    sample is in one bucket: its rows are then grouped where they are."""
    return [c for c in (BUCKET, *SAMPLE) if c != BUCKET or c in s.columns]


def _sample_counts(s: DataFrame, group: list[str]) -> DataFrame:
    """Per group: distinct samples with a row, and those with an expressed row."""
    per_sample = s.groupBy(*group, *_sample(s)).agg(F.max("expressed").alias("_any"))
    return per_sample.groupBy(*group).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(F.when(F.col("_any") == 1, 1).otherwise(0)).cast("long").alias("expressed_samples"),
    )


def _distinct_members(s: DataFrame, group: list[str], member: str) -> DataFrame:
    """Per group: distinct non-null ``member`` values, and those with an expressed row."""
    per_member = (
        s.where(F.col(member).isNotNull())
        .groupBy(*group, member)
        .agg(F.max("expressed").alias("_any"))
    )
    return per_member.groupBy(*group).agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(F.when(F.col("_any") == 1, 1).otherwise(0)).cast("long").alias("expressed_members"),
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


# -- gene x anatomy -----------------------------------------------------------

def marker_structure_expression(s: DataFrame) -> DataFrame:
    """Per gene and structure: samples tested and samples with expression."""
    return _sample_counts(s, ["_marker_key", "_emapa_term_key"])


MARKER_STRUCTURE_EXPRESSION_SQL = over_summary("""
SELECT _marker_key, _emapa_term_key,
       count(DISTINCT (coalesce(_specimen_key, -1), coalesce(_gellane_key, -1))) AS samples,
       count(DISTINCT CASE WHEN expressed = 1 THEN (coalesce(_specimen_key, -1), coalesce(_gellane_key, -1)) END)
           AS expressed_samples
FROM s GROUP BY _marker_key, _emapa_term_key
""")


def marker_stage_expression(s: DataFrame) -> DataFrame:
    """Per gene and stage: samples tested and samples with expression."""
    return _sample_counts(s, ["_marker_key", "_stage_key"])


MARKER_STAGE_EXPRESSION_SQL = over_summary("""
SELECT _marker_key, _stage_key,
       count(DISTINCT (coalesce(_specimen_key, -1), coalesce(_gellane_key, -1))) AS samples,
       count(DISTINCT CASE WHEN expressed = 1 THEN (coalesce(_specimen_key, -1), coalesce(_gellane_key, -1)) END)
           AS expressed_samples
FROM s GROUP BY _marker_key, _stage_key
""")


def structure_stage_gene_counts(s: DataFrame) -> DataFrame:
    """Per structure and stage: genes tested and genes found expressed."""
    per_gene = s.groupBy("_emapa_term_key", "_stage_key", "_marker_key").agg(F.max("expressed").alias("_any"))
    # rows without a gene count none, but their group still appears
    return per_gene.groupBy("_emapa_term_key", "_stage_key").agg(
        F.count("_marker_key").alias("genes"),
        _count_if((F.col("_any") == 1) & F.col("_marker_key").isNotNull()).alias("expressed_genes"),
    )


STRUCTURE_STAGE_GENE_COUNTS_SQL = over_summary("""
SELECT _emapa_term_key, _stage_key,
       count(DISTINCT _marker_key) AS genes,
       count(DISTINCT CASE WHEN expressed = 1 THEN _marker_key END) AS expressed_genes
FROM s GROUP BY _emapa_term_key, _stage_key
""")


def structure_stage_gene_counts_approx(s: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct expressed genes per structure and stage.

    HyperLogLog++ sketches merge map-side, so the hot structure costs one
    small sketch per task; ``rsd`` 0.02 keeps the error within 5% at 95%.
    """
    return (
        s.where(F.col("expressed") == 1)
        .groupBy("_emapa_term_key", "_stage_key")
        .agg(F.approx_count_distinct("_marker_key", rsd).cast("long").alias("expressed_genes"))
    )


def structure_top_markers(s: DataFrame, top: int = 10) -> DataFrame:
    """Per structure, the ``top`` genes expressed in the most samples there.

    The ranking window holds one row per (structure, gene), so a hot
    structure costs its gene count, not its row count.
    """
    expressed = s.where((F.col("expressed") == 1) & F.col("_marker_key").isNotNull())
    counts = expressed.groupBy("_emapa_term_key", "_marker_key", *SAMPLE).agg(F.lit(1).alias("_one")).groupBy(
        "_emapa_term_key", "_marker_key"
    ).agg(F.count(F.lit(1)).alias("expressed_samples"))
    w = Window.partitionBy("_emapa_term_key").orderBy(F.col("expressed_samples").desc(), F.col("_marker_key").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("_emapa_term_key", F.col("rank").cast("int"), "_marker_key", F.col("expressed_samples").cast("long"))
    )


STRUCTURE_TOP_MARKERS_SQL = over_summary("""
SELECT _emapa_term_key, CAST(rank AS INTEGER) AS rank, _marker_key, expressed_samples FROM (
  SELECT _emapa_term_key, _marker_key, expressed_samples,
         row_number() OVER (PARTITION BY _emapa_term_key ORDER BY expressed_samples DESC, _marker_key ASC) AS rank
  FROM (SELECT _emapa_term_key, _marker_key,
               count(DISTINCT (coalesce(_specimen_key, -1), coalesce(_gellane_key, -1))) AS expressed_samples
        FROM s WHERE expressed = 1 AND _marker_key IS NOT NULL
        GROUP BY _emapa_term_key, _marker_key) c
) r WHERE rank <= 10
""")


def structure_specific_markers(s: DataFrame) -> DataFrame:
    """Genes expressed in exactly one (non-null) structure, with the samples there."""
    per_structure = _sample_counts(
        s.where((F.col("expressed") == 1) & F.col("_emapa_term_key").isNotNull()),
        ["_marker_key", "_emapa_term_key"],
    )
    per_gene = per_structure.groupBy("_marker_key").agg(
        F.count(F.lit(1)).alias("_structures"),
        F.min(F.struct("_emapa_term_key", "expressed_samples")).alias("_only"),
    )
    return per_gene.where(F.col("_structures") == 1).select(
        "_marker_key",
        F.col("_only._emapa_term_key").alias("_emapa_term_key"),
        F.col("_only.expressed_samples").cast("long").alias("expressed_samples"),
    )


STRUCTURE_SPECIFIC_MARKERS_SQL = over_summary("""
SELECT _marker_key, any_value(_emapa_term_key) AS _emapa_term_key,
       count(DISTINCT (coalesce(_specimen_key, -1), coalesce(_gellane_key, -1))) AS expressed_samples
FROM s WHERE expressed = 1 AND _emapa_term_key IS NOT NULL
GROUP BY _marker_key
HAVING count(DISTINCT _emapa_term_key) = 1
""")


def marker_earliest_expression(s: DataFrame) -> DataFrame:
    """Per gene and structure: the youngest age (and its least stage) with expression."""
    rows = s.where((F.col("expressed") == 1) & (F.col("agemin") >= 0))
    first = rows.groupBy("_marker_key", "_emapa_term_key").agg(
        F.min(F.struct("agemin", F.col("_stage_key").isNull().alias("_no_stage"), "_stage_key")).alias("_first")
    )
    return first.select(
        "_marker_key",
        "_emapa_term_key",
        F.col("_first.agemin").alias("earliest_agemin"),
        F.col("_first._stage_key").alias("earliest_stage"),
    )


MARKER_EARLIEST_EXPRESSION_SQL = over_summary("""
SELECT m._marker_key, m._emapa_term_key, m.earliest_agemin,
       (SELECT min(x._stage_key) FROM s x
        WHERE x.expressed = 1 AND x.agemin = m.earliest_agemin
          AND x._marker_key IS NOT DISTINCT FROM m._marker_key
          AND x._emapa_term_key IS NOT DISTINCT FROM m._emapa_term_key) AS earliest_stage
FROM (SELECT _marker_key, _emapa_term_key, min(agemin) AS earliest_agemin
      FROM s WHERE expressed = 1 AND agemin >= 0 GROUP BY _marker_key, _emapa_term_key) m
""")


def marker_stage_profile(s: DataFrame) -> DataFrame:
    """Per gene with expression: the ascending distinct stages where it was seen."""
    stages = (
        s.where((F.col("expressed") == 1) & F.col("_stage_key").isNotNull())
        .select("_marker_key", "_stage_key")
        .distinct()
    )
    genes = s.where(F.col("expressed") == 1).select("_marker_key").distinct()
    listed = stages.groupBy("_marker_key").agg(F.sort_array(F.collect_list("_stage_key")).alias("stages"))
    joined = genes.join(listed, genes["_marker_key"].eqNullSafe(listed["_marker_key"]), "left")
    return joined.select(
        genes["_marker_key"],
        F.coalesce(listed["stages"], F.array().cast("array<bigint>")).alias("stages"),
    )


MARKER_STAGE_PROFILE_SQL = over_summary("""
SELECT _marker_key,
       coalesce(list_sort(list_distinct(list(_stage_key) FILTER (WHERE _stage_key IS NOT NULL))), []::BIGINT[])
           AS stages
FROM s WHERE expressed = 1 GROUP BY _marker_key
""")


def _member_counts(s: DataFrame, group: list[str], members: dict[str, list[str]]) -> DataFrame:
    """Per group, distinct counts of several member kinds in one pass.

    Each row is stacked once per kind as (kind, member tuple); a first
    aggregation keeps one row per (group, kind, member) with whether any of
    its rows is expressed, a second counts per group. Members with a NULL
    part are not counted, but their group still appears. Output columns:
    ``<kind>`` (all members) and ``<kind>_expressed``.
    """
    width = max(len(cols) for cols in members.values())
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(kind).alias("kind"),
                    *[
                        (F.col(cols[i]) if i < len(cols) else F.lit(0)).cast("long").alias(f"m{i}")
                        for i in range(width)
                    ],
                )
                for kind, cols in members.items()
            ]
        )
    )
    rows = s.select(*group, "expressed", stacked.alias("_m")).select(*group, "expressed", "_m.*")
    parts = [f"m{i}" for i in range(width)]
    per_member = rows.groupBy(*group, "kind", *parts).agg(F.max("expressed").alias("_any"))
    valid = reduce_and([F.col(p).isNotNull() for p in parts])
    aggs = []
    for kind in members:
        mine = (F.col("kind") == kind) & valid
        aggs.append(_count_if(mine).alias(kind))
        aggs.append(_count_if(mine & (F.col("_any") == 1)).alias(f"{kind}_expressed"))
    return per_member.groupBy(*group).agg(*aggs)


def reduce_and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def marker_expression_breadth(s: DataFrame) -> DataFrame:
    """Per gene: expressed stages, expressed structures, tested structures."""
    counts = _member_counts(s, ["_marker_key"], {"stage": ["_stage_key"], "structure": ["_emapa_term_key"]})
    return counts.select(
        "_marker_key",
        F.col("stage_expressed").alias("stages"),
        F.col("structure_expressed").alias("structures"),
        F.col("structure").alias("tested_structures"),
    )


MARKER_EXPRESSION_BREADTH_SQL = over_summary("""
SELECT _marker_key,
       count(DISTINCT CASE WHEN expressed = 1 THEN _stage_key END) AS stages,
       count(DISTINCT CASE WHEN expressed = 1 THEN _emapa_term_key END) AS structures,
       count(DISTINCT _emapa_term_key) AS tested_structures
FROM s GROUP BY _marker_key
""")


def expression_conflicts(s: DataFrame) -> DataFrame:
    """Gene, structure, stage combinations with both expressed and
    non-expressed rows, counting the samples on each side."""
    per_sample = s.groupBy("_marker_key", "_emapa_term_key", "_stage_key", *_sample(s)).agg(
        F.max("expressed").alias("_pos"), F.min("expressed").alias("_neg")
    )
    return (
        per_sample.groupBy("_marker_key", "_emapa_term_key", "_stage_key")
        .agg(
            _count_if(F.col("_pos") == 1).alias("positive_samples"),
            _count_if(F.col("_neg") == 0).alias("negative_samples"),
        )
        .where((F.col("positive_samples") > 0) & (F.col("negative_samples") > 0))
    )


EXPRESSION_CONFLICTS_SQL = over_summary("""
SELECT _marker_key, _emapa_term_key, _stage_key,
       count(DISTINCT CASE WHEN expressed = 1 THEN (coalesce(_specimen_key, -1), coalesce(_gellane_key, -1)) END)
           AS positive_samples,
       count(DISTINCT CASE WHEN expressed = 0 THEN (coalesce(_specimen_key, -1), coalesce(_gellane_key, -1)) END)
           AS negative_samples
FROM s GROUP BY _marker_key, _emapa_term_key, _stage_key
HAVING bool_or(expressed = 1) AND bool_or(expressed = 0)
""")


# -- anatomy, cell types, strengths ---------------------------------------------

def celltype_structure_expression(s: DataFrame) -> DataFrame:
    """Per cell type and structure: specimens tested and with expression."""
    rows = s.where(F.col("_celltype_term_key").isNotNull())
    per = rows.groupBy("_celltype_term_key", "_emapa_term_key", "_specimen_key").agg(F.max("expressed").alias("_any"))
    return per.groupBy("_celltype_term_key", "_emapa_term_key").agg(
        F.count("_specimen_key").alias("specimens"),
        _count_if((F.col("_any") == 1) & F.col("_specimen_key").isNotNull()).alias("expressed_specimens"),
    )


CELLTYPE_STRUCTURE_EXPRESSION_SQL = over_summary("""
SELECT _celltype_term_key, _emapa_term_key,
       count(DISTINCT _specimen_key) AS specimens,
       count(DISTINCT CASE WHEN expressed = 1 THEN _specimen_key END) AS expressed_specimens
FROM s WHERE _celltype_term_key IS NOT NULL
GROUP BY _celltype_term_key, _emapa_term_key
""")


def strength_combination_counts(s: DataFrame) -> DataFrame:
    """Per ordered strength list: rows and expressed rows."""
    return s.groupBy("strength").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(F.col("expressed") == 1).alias("expressed_rows")
    )


STRENGTH_COMBINATION_COUNTS_SQL = over_summary("""
SELECT strength, count(*) AS rows, count(*) FILTER (WHERE expressed = 1) AS expressed_rows
FROM s GROUP BY strength
""")


def recombinase_structure_activity(s: DataFrame) -> DataFrame:
    """Per structure: recombinase rows, those active, and their assays."""
    per_assay = s.where(F.col("isrecombinase") == 1).groupBy("_emapa_term_key", "_assay_key").agg(
        F.count(F.lit(1)).alias("_rows"), _count_if(F.col("expressed") == 1).alias("_active")
    )
    return per_assay.groupBy("_emapa_term_key").agg(
        F.sum("_rows").alias("rows"), F.sum("_active").alias("active_rows"), F.count("_assay_key").alias("assays")
    )


RECOMBINASE_STRUCTURE_ACTIVITY_SQL = over_summary("""
SELECT _emapa_term_key, count(*) AS rows, count(*) FILTER (WHERE expressed = 1) AS active_rows,
       count(DISTINCT _assay_key) AS assays
FROM s WHERE isrecombinase = 1 GROUP BY _emapa_term_key
""")


# -- publications, assays, genotypes ------------------------------------------

def _per_assay(s: DataFrame) -> DataFrame:
    s = s if "hasimage" in s.columns else s.withColumn("hasimage", F.lit(None).cast("int"))
    return s.groupBy("_assay_key").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("expressed") == 1).alias("expressed_rows"),
        _count_if(F.col("_specimen_key").isNotNull()).alias("insitu_rows"),
        _count_if(F.col("_gellane_key").isNotNull()).alias("gel_rows"),
        F.min("_expression_key").alias("first_key"),
        F.max("_expression_key").alias("last_key"),
        F.max("hasimage").alias("hasimage"),
    )


def reference_expression_summary(s: DataFrame, src: Sources) -> DataFrame:
    """Per publication of gxd_assay: assays, summarized assays, their genes, rows."""
    assays = src.gxd_assay.where(F.col("_refs_key").isNotNull()).select("_assay_key", "_refs_key", "_marker_key")
    joined = assays.join(_per_assay(s).select("_assay_key", "rows"), "_assay_key", "left")
    summarized = joined.where(F.col("rows").isNotNull())
    genes = _distinct_members(summarized.withColumn("expressed", F.lit(1)), ["_refs_key"], "_marker_key").select(
        "_refs_key", F.col("members").alias("genes")
    )
    counts = joined.groupBy("_refs_key").agg(
        F.count(F.lit(1)).alias("assays"),
        F.count("rows").alias("summarized_assays"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
    )
    return counts.join(genes, "_refs_key", "left").select(
        "_refs_key", "assays", "summarized_assays", F.coalesce("genes", F.lit(0)).cast("long").alias("genes"), "rows"
    )


REFERENCE_EXPRESSION_SUMMARY_SQL = over_summary("""
SELECT a._refs_key, count(*) AS assays, count(r._assay_key) AS summarized_assays,
       count(DISTINCT CASE WHEN r._assay_key IS NOT NULL THEN a._marker_key END) AS genes,
       coalesce(sum(r.n), 0) AS rows
FROM gxd_assay a
LEFT JOIN (SELECT _assay_key, count(*) AS n FROM s GROUP BY _assay_key) r ON r._assay_key = a._assay_key
WHERE a._refs_key IS NOT NULL
GROUP BY a._refs_key
""")


def reference_structure_coverage(s: DataFrame) -> DataFrame:
    """Per publication in the summary: structures, structure-stage pairs, genes."""
    counts = _member_counts(
        s,
        ["_refs_key"],
        {"structures": ["_emapa_term_key"], "stage_structures": ["_emapa_term_key", "_stage_key"],
         "genes": ["_marker_key"]},
    )
    return counts.select("_refs_key", "structures", "stage_structures", "genes")


REFERENCE_STRUCTURE_COVERAGE_SQL = over_summary("""
SELECT _refs_key, count(DISTINCT _emapa_term_key) AS structures,
       count(DISTINCT CASE WHEN _emapa_term_key IS NOT NULL AND _stage_key IS NOT NULL
                           THEN (_emapa_term_key, _stage_key) END) AS stage_structures,
       count(DISTINCT _marker_key) AS genes
FROM s GROUP BY _refs_key
""")


def image_coverage_by_reference(s: DataFrame) -> DataFrame:
    """Per publication in the summary: assays and assays with a usable image."""
    per_assay = s.groupBy("_refs_key", "_assay_key").agg(F.max("hasimage").alias("_img"))
    return per_assay.groupBy("_refs_key").agg(
        F.count("_assay_key").alias("assays"),
        _count_if((F.col("_img") == 1) & F.col("_assay_key").isNotNull()).alias("imaged_assays"),
    )


IMAGE_COVERAGE_BY_REFERENCE_SQL = over_summary("""
SELECT _refs_key, count(DISTINCT _assay_key) AS assays,
       count(DISTINCT CASE WHEN hasimage = 1 THEN _assay_key END) AS imaged_assays
FROM s GROUP BY _refs_key
""")


def assay_type_breakdown(s: DataFrame, src: Sources) -> DataFrame:
    """Per assay type of gxd_assay (NULL and unknown types included)."""
    per_assay = _per_assay(s).select("_assay_key", "rows", "expressed_rows")
    joined = src.gxd_assay.select("_assay_key", "_assaytype_key").join(per_assay, "_assay_key", "left")
    counts = joined.groupBy("_assaytype_key").agg(
        F.count(F.lit(1)).alias("assays"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("expressed_rows"), F.lit(0)).cast("long").alias("expressed_rows"),
    )
    types = src.gxd_assaytype.select("_assaytype_key", "assaytype")
    return counts.join(types, "_assaytype_key", "left").select(
        "_assaytype_key", "assaytype", "assays", "rows", "expressed_rows"
    )


ASSAY_TYPE_BREAKDOWN_SQL = over_summary("""
SELECT a._assaytype_key, any_value(t.assaytype) AS assaytype, count(*) AS assays,
       coalesce(sum(r.n), 0) AS rows, coalesce(sum(r.e), 0) AS expressed_rows
FROM gxd_assay a
LEFT JOIN (SELECT _assay_key, count(*) AS n, count(*) FILTER (WHERE expressed = 1) AS e
           FROM s GROUP BY _assay_key) r ON r._assay_key = a._assay_key
LEFT JOIN gxd_assaytype t ON t._assaytype_key = a._assaytype_key
GROUP BY a._assaytype_key
""")


def assay_summary_row_counts(s: DataFrame) -> DataFrame:
    """Per summarized assay: rows by branch, expressed rows, key range."""
    return _per_assay(s).select("_assay_key", "insitu_rows", "gel_rows", "expressed_rows", "first_key", "last_key")


ASSAY_SUMMARY_ROW_COUNTS_SQL = over_summary("""
SELECT _assay_key, count(_specimen_key) AS insitu_rows, count(_gellane_key) AS gel_rows,
       count(*) FILTER (WHERE expressed = 1) AS expressed_rows,
       min(_expression_key) AS first_key, max(_expression_key) AS last_key
FROM s GROUP BY _assay_key
""")


def mixed_branch_assays(s: DataFrame, src: Sources) -> DataFrame:
    """Assays with both in-situ and gel rows, where rebuild and refresh disagree."""
    per_assay = _per_assay(s).where((F.col("insitu_rows") > 0) & (F.col("gel_rows") > 0))
    types = src.gxd_assay.select("_assay_key", "_assaytype_key").join(
        src.gxd_assaytype.select("_assaytype_key", "isgelassay"), "_assaytype_key", "left"
    )
    return per_assay.join(types, "_assay_key", "left").select(
        "_assay_key", F.col("isgelassay").cast("int"), "insitu_rows", "gel_rows", F.col("hasimage").cast("int")
    )


MIXED_BRANCH_ASSAYS_SQL = over_summary("""
SELECT r._assay_key, CAST(t.isgelassay AS INTEGER) AS isgelassay, r.insitu_rows, r.gel_rows, r.hasimage
FROM (SELECT _assay_key, count(_specimen_key) AS insitu_rows, count(_gellane_key) AS gel_rows,
             CAST(max(hasimage) AS INTEGER) AS hasimage
      FROM s GROUP BY _assay_key HAVING count(_specimen_key) > 0 AND count(_gellane_key) > 0) r
LEFT JOIN gxd_assay a ON a._assay_key = r._assay_key
LEFT JOIN gxd_assaytype t ON t._assaytype_key = a._assaytype_key
""")


def assays_without_summary_rows(s: DataFrame, src: Sources) -> DataFrame:
    """Assays with no summary row, with their specimen and lane counts."""
    missing = src.gxd_assay.select("_assay_key", "_assaytype_key").join(
        s.select("_assay_key").distinct(), "_assay_key", "left_anti"
    )
    specimens = src.gxd_specimen.groupBy("_assay_key").agg(F.count(F.lit(1)).alias("specimens"))
    lanes = src.gxd_gellane.groupBy("_assay_key").agg(F.count(F.lit(1)).alias("lanes"))
    return (
        missing.join(specimens, "_assay_key", "left")
        .join(lanes, "_assay_key", "left")
        .select(
            "_assay_key",
            "_assaytype_key",
            F.coalesce("specimens", F.lit(0)).cast("long").alias("specimens"),
            F.coalesce("lanes", F.lit(0)).cast("long").alias("lanes"),
        )
    )


ASSAYS_WITHOUT_SUMMARY_ROWS_SQL = over_summary("""
SELECT a._assay_key, a._assaytype_key,
       (SELECT count(*) FROM gxd_specimen x WHERE x._assay_key = a._assay_key) AS specimens,
       (SELECT count(*) FROM gxd_gellane x WHERE x._assay_key = a._assay_key) AS lanes
FROM gxd_assay a
WHERE a._assay_key NOT IN (SELECT _assay_key FROM s WHERE _assay_key IS NOT NULL)
""")


def genotype_expression_summary(s: DataFrame) -> DataFrame:
    """Per genotype: samples, samples with expression, rows."""
    per_sample = s.groupBy("_genotype_key", *_sample(s)).agg(F.max("expressed").alias("_any"), F.count(F.lit(1)).alias("_rows"))
    return per_sample.groupBy("_genotype_key").agg(
        F.count(F.lit(1)).alias("samples"),
        _count_if(F.col("_any") == 1).alias("expressed_samples"),
        F.sum("_rows").alias("rows"),
    )


GENOTYPE_EXPRESSION_SUMMARY_SQL = over_summary("""
SELECT _genotype_key,
       count(DISTINCT (coalesce(_specimen_key, -1), coalesce(_gellane_key, -1))) AS samples,
       count(DISTINCT CASE WHEN expressed = 1 THEN (coalesce(_specimen_key, -1), coalesce(_gellane_key, -1)) END)
           AS expressed_samples,
       count(*) AS rows
FROM s GROUP BY _genotype_key
""")


# -- numbering and validation ---------------------------------------------------

def summary_bucket_key_ranges(s: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per assay-key bucket: rows and the key range they occupy."""
    return (
        s.withColumn("bucket", assay_bucket(F.col("_assay_key"), rules))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("_expression_key").alias("first_key"),
            F.max("_expression_key").alias("last_key"),
        )
    )


SUMMARY_BUCKET_KEY_RANGES_SQL = over_summary("""
SELECT CAST(floor(_assay_key / 1000.0) AS BIGINT) AS bucket, count(*) AS rows,
       min(_expression_key) AS first_key, max(_expression_key) AS last_key
FROM s GROUP BY 1
""")


def summary_grain_check(s: DataFrame, fail: bool = True) -> DataFrame:
    """One row validating a summary: unique grain, keys 1..N, flags in {0, 1}
    and exactly one sample key per row. With ``fail``, evaluating the row
    raises when an equality does not hold."""
    flags_ok = F.lit(True)
    for flag in ("expressed", "isforgxd", "isrecombinase", "hasimage"):
        flags_ok = flags_ok & F.coalesce(F.col(flag).isin(0, 1), F.lit(False))
    one_sample = F.col("_specimen_key").isNull() != F.col("_gellane_key").isNull()
    # per grain first (partial aggregates collapse map-side), then one row
    grains = s.groupBy(*SAMPLE, "_emapa_term_key", "_stage_key", "_celltype_term_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("_expression_key").alias("_min_key"),
        F.max("_expression_key").alias("_max_key"),
        _count_if(~(flags_ok & one_sample)).alias("_bad"),
    )
    out = grains.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_grains"),
        F.min("_min_key").alias("min_key"),
        F.max("_max_key").alias("max_key"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("bad_flags"),
    )
    if not fail:
        return out
    healthy = (
        (F.col("rows") == F.col("distinct_grains"))
        & ((F.col("rows") == 0) | ((F.col("min_key") == 1) & (F.col("max_key") == F.col("rows"))))
        & (F.col("bad_flags") == 0)
    )
    return out.select(
        F.when(healthy, F.col("rows")).otherwise(
            F.raise_error(F.lit("expression summary failed its grain, key or flag check"))
        ).cast("long").alias("rows"),
        "distinct_grains",
        "min_key",
        "max_key",
        "bad_flags",
    )


SUMMARY_GRAIN_CHECK_SQL = over_summary("""
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT _specimen_key, _gellane_key, _emapa_term_key, _stage_key,
                                     _celltype_term_key FROM s) g) AS distinct_grains,
       min(_expression_key) AS min_key, max(_expression_key) AS max_key,
       count(*) FILTER (WHERE NOT (coalesce(expressed IN (0, 1), false) AND coalesce(isforgxd IN (0, 1), false)
                                   AND coalesce(isrecombinase IN (0, 1), false) AND coalesce(hasimage IN (0, 1), false)
                                   AND ((_specimen_key IS NULL) <> (_gellane_key IS NULL)))) AS bad_flags
FROM s
""")


# -- co-expression --------------------------------------------------------------

def marker_pair_shared_structures(s: DataFrame, top: int = 100, first_candidates: int = 32) -> DataFrame:
    """The ``top`` gene pairs (a < b) expressed together in the most
    (structure, stage) combinations; ties by marker_a, then marker_b.

    Exact without counting every pair: two genes share at most as many
    combinations as the smaller of their degrees (combinations where each
    is expressed). Pairs are counted only among candidate genes of the
    highest degrees; the ``top``-th best count L is then a lower bound of
    the answer's cut-off, and every pair that can reach L has both genes of
    degree >= L. When all such genes are candidates the candidate ranking is
    the exact answer (ties included); otherwise the candidate set grows to
    them and the count repeats. Each round emits pairs only among
    candidates, never among all genes of a hot structure.
    """
    from anlage.operators.keys import stage_table

    expressed = stage_table(
        s.where(
            (F.col("expressed") == 1)
            & F.col("_marker_key").isNotNull()
            & F.col("_emapa_term_key").isNotNull()
            & F.col("_stage_key").isNotNull()
        )
        .select("_marker_key", "_emapa_term_key", "_stage_key")
        .distinct(),
        "coexpression",
    )
    degree = expressed.groupBy("_marker_key").agg(F.count(F.lit(1)).alias("degree"))
    genes = degree.count()
    wanted = first_candidates
    while True:
        cutoff_row = (
            degree.orderBy(F.col("degree").desc(), F.col("_marker_key").asc()).limit(wanted).agg(F.min("degree")).first()
        )
        cutoff = cutoff_row[0] if cutoff_row and cutoff_row[0] is not None else 1
        candidates = degree.where(F.col("degree") >= cutoff).select("_marker_key")
        members = expressed.join(candidates, "_marker_key", "left_semi")
        left = members.select(F.col("_marker_key").alias("marker_a"), "_emapa_term_key", "_stage_key")
        right = members.select(F.col("_marker_key").alias("marker_b"), "_emapa_term_key", "_stage_key")
        pairs = (
            left.join(right, ["_emapa_term_key", "_stage_key"])
            .where(F.col("marker_a") < F.col("marker_b"))
            .groupBy("marker_a", "marker_b")
            .agg(F.count(F.lit(1)).alias("shared"))
        )
        ranked = stage_table(pairs.orderBy(F.col("shared").desc(), "marker_a", "marker_b").limit(top), "coexpression-top")
        found = ranked.agg(F.count(F.lit(1)), F.min("shared")).first()
        bound = found[1] if found[0] == top else 1
        reach = degree.where(F.col("degree") >= bound).count()
        in_set = degree.where(F.col("degree") >= cutoff).count()
        complete = (found[0] == top and reach <= in_set) or in_set >= genes
        if complete:
            return ranked.select("marker_a", "marker_b", F.col("shared").cast("long"))
        wanted = max(reach, 2 * wanted)


MARKER_PAIR_SHARED_STRUCTURES_SQL = over_summary("""
SELECT marker_a, marker_b, shared FROM (
  SELECT a._marker_key AS marker_a, b._marker_key AS marker_b, count(*) AS shared
  FROM (SELECT DISTINCT _marker_key, _emapa_term_key, _stage_key FROM s
        WHERE expressed = 1 AND _marker_key IS NOT NULL) a
  JOIN (SELECT DISTINCT _marker_key, _emapa_term_key, _stage_key FROM s
        WHERE expressed = 1 AND _marker_key IS NOT NULL) b
    ON a._emapa_term_key = b._emapa_term_key AND a._stage_key = b._stage_key AND a._marker_key < b._marker_key
  GROUP BY 1, 2
  ORDER BY shared DESC, marker_a, marker_b
  LIMIT 100
) t
""")
