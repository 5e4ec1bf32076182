"""Audits of the raw sources: what is dirty, orphaned, repeated or dropped.

Each audit is one pass of built-in aggregations over the tables it names;
per-reference counts unpivot their checks into rows so one scan per table
serves every reference column of that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anlage.operators.observations import known_bands, sample_lanes, strength_terms
from anlage.rules import DEFAULT_RULES, Rules
from anlage.sources.catalog import Sources


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def age_bound_anomalies(src: Sources) -> DataFrame:
    """Samples whose age bounds are missing, reversed or negative."""
    def flagged(df: DataFrame, kind: str, key: str) -> DataFrame:
        missing = F.col("agemin").isNull() | F.col("agemax").isNull()
        reversed_ = F.col("agemin") > F.col("agemax")
        negative = (F.col("agemin") < 0) | (F.col("agemax") < 0)
        return df.where(missing | reversed_ | negative).select(
            F.lit(kind).alias("kind"),
            F.col(key).alias("sample_key"),
            "age",
            "agemin",
            "agemax",
            F.when(missing, "missing").when(reversed_, "reversed").otherwise("negative").alias("problem"),
        )

    return flagged(src.gxd_specimen, "specimen", "_specimen_key").unionByName(
        flagged(src.gxd_gellane, "lane", "_gellane_key")
    )


AGE_BOUND_ANOMALIES_SQL = """
SELECT kind, sample_key, age, agemin, agemax,
       CASE WHEN agemin IS NULL OR agemax IS NULL THEN 'missing'
            WHEN agemin > agemax THEN 'reversed' ELSE 'negative' END AS problem
FROM (SELECT 'specimen' AS kind, _specimen_key AS sample_key, age, agemin, agemax FROM gxd_specimen
      UNION ALL
      SELECT 'lane', _gellane_key, age, agemin, agemax FROM gxd_gellane) x
WHERE agemin IS NULL OR agemax IS NULL OR agemin > agemax OR agemin < 0 OR agemax < 0
"""


def duplicate_link_audit(src: Sources) -> DataFrame:
    """Exact repeated rows in the link tables (lists compared element-wise)."""
    def audit(name: str, df: DataFrame) -> DataFrame:
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return distinct_rows.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        )

    return _union(
        [
            audit("gxd_isresultstructure", src.gxd_isresultstructure),
            audit("gxd_gellanestructure", src.gxd_gellanestructure),
            audit("gxd_allelegenotype", src.gxd_allelegenotype),
        ]
    )


DUPLICATE_LINK_AUDIT_SQL = """
SELECT 'gxd_isresultstructure' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM gxd_isresultstructure)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gxd_isresultstructure)) AS repeated
FROM gxd_isresultstructure
UNION ALL
SELECT 'gxd_gellanestructure', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM gxd_gellanestructure)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gxd_gellanestructure))
FROM gxd_gellanestructure
UNION ALL
SELECT 'gxd_allelegenotype', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM gxd_allelegenotype)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gxd_allelegenotype))
FROM gxd_allelegenotype
"""


def extraction_loss_report(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Observations that never reach the summary, counted by reason."""
    terms = strength_terms(src).select("_strength_key").withColumn("_known", F.lit(True))
    results = src.gxd_insituresult.select("_result_key", "_strength_key").join(terms, "_strength_key", "left")
    linked = src.gxd_isresultstructure.select("_result_key").distinct().withColumn("_linked", F.lit(True))
    result_counts = results.join(linked, "_result_key", "left").agg(
        _count_if(F.col("_known").isNull()).alias("result_unknown_strength"),
        _count_if(F.col("_known").isNotNull() & F.col("_linked").isNull()).alias("result_no_structure"),
    )
    bands = src.gxd_gelband.select("_gellane_key", "_strength_key").join(terms, "_strength_key", "left")
    band_counts = bands.agg(_count_if(F.col("_known").isNull()).alias("band_unknown_strength"))
    samples = sample_lanes(src, rules).select("_gellane_key").withColumn("_sample", F.lit(True))
    lane_links = src.gxd_gellanestructure.select("_gellane_key").distinct().withColumn("_linked", F.lit(True))
    lane_bands = known_bands(src).select("_gellane_key").distinct().withColumn("_banded", F.lit(True))
    lanes = (
        src.gxd_gellane.select("_gellane_key")
        .join(samples, "_gellane_key", "left")
        .join(lane_links, "_gellane_key", "left")
        .join(lane_bands, "_gellane_key", "left")
    )
    lane_counts = lanes.agg(
        _count_if(F.col("_sample").isNull()).alias("lane_control"),
        _count_if(F.col("_sample").isNotNull() & F.col("_linked").isNull()).alias("lane_no_structure"),
        _count_if(F.col("_sample").isNotNull() & F.col("_banded").isNull()).alias("lane_no_band"),
    )
    def stacked(counts: DataFrame) -> DataFrame:
        """The one-row count table as (reason, rows) rows."""
        pairs = [
            F.struct(F.lit(r).alias("reason"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("rows"))
            for r in counts.columns
        ]
        return counts.select(F.explode(F.array(*pairs)).alias("_r")).select("_r.reason", "_r.rows")

    return _union([stacked(result_counts), stacked(lane_counts), stacked(band_counts)])


EXTRACTION_LOSS_REPORT_SQL = """
WITH known AS (SELECT _term_key FROM voc_term),
samples AS (SELECT _gellane_key FROM gxd_gellane
            WHERE _gelcontrol_key IN (SELECT _term_key FROM voc_term WHERE term = 'No'))
SELECT 'result_unknown_strength' AS reason,
       (SELECT count(*) FROM gxd_insituresult WHERE _strength_key IS NULL
            OR _strength_key NOT IN (SELECT _term_key FROM known)) AS rows
UNION ALL
SELECT 'result_no_structure',
       (SELECT count(*) FROM gxd_insituresult r WHERE r._strength_key IN (SELECT _term_key FROM known)
            AND NOT EXISTS (SELECT 1 FROM gxd_isresultstructure l WHERE l._result_key = r._result_key))
UNION ALL
SELECT 'lane_control',
       (SELECT count(*) FROM gxd_gellane WHERE _gellane_key NOT IN (SELECT _gellane_key FROM samples))
UNION ALL
SELECT 'lane_no_structure',
       (SELECT count(*) FROM gxd_gellane g WHERE g._gellane_key IN (SELECT _gellane_key FROM samples)
            AND NOT EXISTS (SELECT 1 FROM gxd_gellanestructure l WHERE l._gellane_key = g._gellane_key))
UNION ALL
SELECT 'lane_no_band',
       (SELECT count(*) FROM gxd_gellane g WHERE g._gellane_key IN (SELECT _gellane_key FROM samples)
            AND NOT EXISTS (SELECT 1 FROM gxd_gelband b WHERE b._gellane_key = g._gellane_key
                              AND b._strength_key IN (SELECT _term_key FROM known)))
UNION ALL
SELECT 'band_unknown_strength',
       (SELECT count(*) FROM gxd_gelband WHERE _strength_key IS NULL
            OR _strength_key NOT IN (SELECT _term_key FROM known))
"""


def source_orphan_audit(src: Sources) -> DataFrame:
    """Per reference column: non-null references checked and those without a parent.

    Each reference is a left join of the referring column to its parent's
    distinct keys; repeated rows and list elements count each time.
    """
    def parent(df: DataFrame, key: str) -> DataFrame:
        return df.select(F.col(key).alias("_parent")).where(F.col("_parent").isNotNull()).distinct().withColumn(
            "_found", F.lit(True)
        )

    assays = parent(src.gxd_assay, "_assay_key")
    specimens = parent(src.gxd_specimen, "_specimen_key")
    results = parent(src.gxd_insituresult, "_result_key")
    lanes = parent(src.gxd_gellane, "_gellane_key")
    types = parent(src.gxd_assaytype, "_assaytype_key")
    panes = parent(src.img_imagepane, "_imagepane_key")
    terms = parent(src.voc_term, "_term_key")

    def check(table: str, column: str, refs: DataFrame, parents: DataFrame) -> DataFrame:
        keyed = refs.select(F.col(column).alias("_parent")).where(F.col("_parent").isNotNull())
        return keyed.join(parents, "_parent", "left").agg(
            F.count(F.lit(1)).alias("checked"), _count_if(F.col("_found").isNull()).alias("orphans")
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "checked",
                 F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"))

    pane_elements = src.gxd_insituresult.select(F.explode("imagepane_keys").alias("imagepane_keys"))
    checks = [
        check("gxd_specimen", "_assay_key", src.gxd_specimen, assays),
        check("gxd_gellane", "_assay_key", src.gxd_gellane, assays),
        check("gxd_insituresult", "_specimen_key", src.gxd_insituresult, specimens),
        check("gxd_isresultstructure", "_result_key", src.gxd_isresultstructure, results),
        check("gxd_gellanestructure", "_gellane_key", src.gxd_gellanestructure, lanes),
        check("gxd_gelband", "_gellane_key", src.gxd_gelband, lanes),
        check("gxd_assay", "_assaytype_key", src.gxd_assay, types),
        check("gxd_assay", "_imagepane_key", src.gxd_assay, panes),
        check("gxd_insituresult", "imagepane_keys", pane_elements, panes),
        check("gxd_insituresult", "_strength_key", src.gxd_insituresult, terms),
        check("gxd_gelband", "_strength_key", src.gxd_gelband, terms),
        check("gxd_gellane", "_gelcontrol_key", src.gxd_gellane, terms),
        check("gxd_assay", "_reportergene_key", src.gxd_assay, terms),
        check("gxd_isresultstructure", "_emapa_term_key", src.gxd_isresultstructure, terms),
        check("gxd_gellanestructure", "_emapa_term_key", src.gxd_gellanestructure, terms),
    ]
    return _union(checks)


def _orphan_sql(table: str, column: str, parent_table: str, parent_key: str, source: str | None = None) -> str:
    rel = source or table
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked, "
        f"count(*) FILTER (WHERE {column} NOT IN (SELECT {parent_key} FROM {parent_table} "
        f"WHERE {parent_key} IS NOT NULL)) AS orphans FROM {rel} WHERE {column} IS NOT NULL"
    )


SOURCE_ORPHAN_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _orphan_sql("gxd_specimen", "_assay_key", "gxd_assay", "_assay_key"),
        _orphan_sql("gxd_gellane", "_assay_key", "gxd_assay", "_assay_key"),
        _orphan_sql("gxd_insituresult", "_specimen_key", "gxd_specimen", "_specimen_key"),
        _orphan_sql("gxd_isresultstructure", "_result_key", "gxd_insituresult", "_result_key"),
        _orphan_sql("gxd_gellanestructure", "_gellane_key", "gxd_gellane", "_gellane_key"),
        _orphan_sql("gxd_gelband", "_gellane_key", "gxd_gellane", "_gellane_key"),
        _orphan_sql("gxd_assay", "_assaytype_key", "gxd_assaytype", "_assaytype_key"),
        _orphan_sql("gxd_assay", "_imagepane_key", "img_imagepane", "_imagepane_key"),
        _orphan_sql(
            "gxd_insituresult", "imagepane_keys", "img_imagepane", "_imagepane_key",
            "(SELECT unnest(imagepane_keys) AS imagepane_keys FROM gxd_insituresult)",
        ),
        _orphan_sql("gxd_insituresult", "_strength_key", "voc_term", "_term_key"),
        _orphan_sql("gxd_gelband", "_strength_key", "voc_term", "_term_key"),
        _orphan_sql("gxd_gellane", "_gelcontrol_key", "voc_term", "_term_key"),
        _orphan_sql("gxd_assay", "_reportergene_key", "voc_term", "_term_key"),
        _orphan_sql("gxd_isresultstructure", "_emapa_term_key", "voc_term", "_term_key"),
        _orphan_sql("gxd_gellanestructure", "_emapa_term_key", "voc_term", "_term_key"),
    ]
)


def strength_term_usage(src: Sources) -> DataFrame:
    """Per strength key of results or bands (NULL as one group): term and uses."""
    uses = src.gxd_insituresult.select("_strength_key", F.lit(1).alias("_r"), F.lit(0).alias("_b")).unionByName(
        src.gxd_gelband.select("_strength_key", F.lit(0).alias("_r"), F.lit(1).alias("_b"))
    )
    counts = uses.groupBy("_strength_key").agg(
        F.sum("_r").cast("long").alias("results"), F.sum("_b").cast("long").alias("bands")
    )
    return counts.join(strength_terms(src).withColumnRenamed("strength", "term"), "_strength_key", "left").select(
        "_strength_key", "term", "results", "bands"
    )


STRENGTH_TERM_USAGE_SQL = """
SELECT u._strength_key, any_value(t.term) AS term, sum(u.r) AS results, sum(u.b) AS bands
FROM (SELECT _strength_key, 1 AS r, 0 AS b FROM gxd_insituresult
      UNION ALL SELECT _strength_key, 0, 1 FROM gxd_gelband) u
LEFT JOIN voc_term t ON t._term_key = u._strength_key
GROUP BY u._strength_key
"""
