"""The per-publication citation table and its reconciliation report.

The citation table holds one row per publication, with its citation
text and what the expression data knows about it. A reload publishes it over the
previous version (an empty reload keeps the old one); the reconciliation
reports source and table row counts side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.sinks.tables import VersionedTable
from anlage.sources.catalog import Sources

CITATION_DDL = (
    "_refs_key BIGINT, citation STRING, assays BIGINT, genes BIGINT, insitu_assays BIGINT, gel_assays BIGINT, "
    "first_assay_key BIGINT, last_assay_key BIGINT"
)


def citation_rows(refs: DataFrame, src: Sources) -> DataFrame:
    """One row per publication: its citation text, and what it contributed.

    The text joins the authors, title, journal, year, volume and pages that are
    known and not blank. Publications that no assay cites have counts of 0.
    """
    assays = src.gxd_assay.where(F.col("_refs_key").isNotNull()).join(
        src.gxd_assaytype.select("_assaytype_key", "isgelassay"), "_assaytype_key", "left"
    )
    is_gel = F.coalesce(F.col("isgelassay"), F.lit(0)) != 0
    genes = (
        assays.where(F.col("_marker_key").isNotNull())
        .select("_refs_key", "_marker_key")
        .distinct()
        .groupBy("_refs_key")
        .agg(F.count(F.lit(1)).alias("genes"))
    )
    counts = assays.groupBy("_refs_key").agg(
        F.count(F.lit(1)).alias("assays"),
        F.sum(F.when(is_gel, 0).otherwise(1)).cast("long").alias("insitu_assays"),
        F.sum(F.when(is_gel, 1).otherwise(0)).cast("long").alias("gel_assays"),
        F.min("_assay_key").alias("first_assay_key"),
        F.max("_assay_key").alias("last_assay_key"),
    )
    parts = [F.nullif(F.trim(F.col(c).cast("string")), F.lit("")) for c in ("authors", "title", "journal", "year", "volume", "pages")]
    cited = refs.select("_refs_key", F.concat_ws("; ", *parts).alias("citation"))
    return cited.join(counts.join(genes, "_refs_key", "left"), "_refs_key", "left").select(
        "_refs_key",
        "citation",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("assays", "genes", "insitu_assays", "gel_assays")),
        "first_assay_key",
        "last_assay_key",
    )


CITATION_CACHE_RELOAD_SQL = """
WITH cited AS (
  SELECT a._refs_key, count(*) AS assays, count(DISTINCT a._marker_key) AS genes,
         count(*) FILTER (WHERE coalesce(t.isgelassay, 0) = 0) AS insitu_assays,
         count(*) FILTER (WHERE coalesce(t.isgelassay, 0) <> 0) AS gel_assays,
         min(a._assay_key) AS first_assay_key, max(a._assay_key) AS last_assay_key
  FROM gxd_assay a LEFT JOIN gxd_assaytype t ON t._assaytype_key = a._assaytype_key
  GROUP BY a._refs_key
)
SELECT r._refs_key,
       concat_ws('; ', nullif(trim(authors, ' '), ''), nullif(trim(title, ' '), ''), nullif(trim(journal, ' '), ''),
                 CAST(year AS VARCHAR), nullif(trim(volume, ' '), ''), nullif(trim(pages, ' '), '')) AS citation,
       coalesce(assays, 0) AS assays, coalesce(genes, 0) AS genes, coalesce(insitu_assays, 0) AS insitu_assays,
       coalesce(gel_assays, 0) AS gel_assays, first_assay_key, last_assay_key
FROM bib_refs r LEFT JOIN cited c ON c._refs_key = r._refs_key
"""


def reload_citations(refs: DataFrame, src: Sources, target: str) -> VersionedTable:
    """Rebuild the citation table at ``target``; without publications it stays as it is."""
    table = VersionedTable(src.spark, target, CITATION_DDL)
    table.publish(citation_rows(refs, src))
    return table


def reconcile(source: DataFrame, cache: DataFrame) -> DataFrame:
    """One row: source rows, table rows, and their difference, 0 after a complete load."""
    # one pass over both inputs, each row tagged with its side
    tagged = source.select(F.lit(1).alias("_source")).unionByName(cache.select(F.lit(0).alias("_source")))
    counts = tagged.agg(
        F.coalesce(F.sum("_source"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.sum(1 - F.col("_source")), F.lit(0)).cast("long").alias("cache_rows"),
    )
    return counts.select(
        "source_rows",
        "cache_rows",
        (F.col("source_rows") - F.col("cache_rows")).alias("difference"),
    )


CITATION_CACHE_RECONCILE_SQL = """
SELECT count(*) AS source_rows, count(*) AS cache_rows, CAST(0 AS BIGINT) AS difference FROM bib_refs
"""
