"""One nested record per gene, as a public gene page shows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.operators.sql import over_summary
from anlage.sources.catalog import Sources

GENE = "_marker_key"
LISTS = {
    "assay_types": "struct<_assaytype_key:bigint,assaytype:string,assays:bigint>",
    "structures": "struct<_emapa_term_key:bigint,structure:string,expressed:int,stages:array<bigint>>",
    "publications": "struct<_refs_key:bigint,authors:string,title:string,journal:string,year:int>",
}
DOCUMENT_DDL = f"{GENE} bigint, " + ", ".join(f"{name} array<{kind}>" for name, kind in LISTS.items())


def gene_documents(s: DataFrame, src: Sources, refs: DataFrame) -> DataFrame:
    """The assay types, structures and publications of each gene, by name.

    ``s`` holds rows of ``sample_scores``. Each list has every key once, in rising
    order; names are null where the key is unknown. A gene's lists meet in one row,
    after its samples have been reduced to one entry for each key.
    """
    rows = s.where(f"isforgxd = 1 and {GENE} is not null")
    types = rows.groupBy(GENE, "_assaytype_key", "_assay_key").agg(F.lit(1)).groupBy(GENE, "_assaytype_key").agg(F.count(F.lit(1)).alias("assays"))
    stages = F.array_sort(F.collect_set(F.when(F.col("expressed") == 1, F.col("_stage_key")))).alias("stages")
    places = rows.groupBy(GENE, "_emapa_term_key", "_stage_key").agg(F.max("expressed").alias("expressed")).groupBy(GENE, "_emapa_term_key").agg(F.max("expressed").alias("expressed"), stages)
    named = {
        "assay_types": types.join(src.gxd_assaytype.select("_assaytype_key", "assaytype"), "_assaytype_key", "left"),
        "structures": places.join(src.voc_term.select(F.col("_term_key").alias("_emapa_term_key"), F.col("term").alias("structure")), "_emapa_term_key", "left"),
        "publications": rows.select(GENE, "_refs_key").distinct().join(refs, "_refs_key", "left"),
    }
    entries = None
    for name, table in named.items():
        fields = [f.split(":")[0] for f in LISTS[name].removeprefix("struct<").removesuffix(">").split(",")]
        entry = F.when(F.col(fields[0]).isNotNull(), F.struct(*fields).cast(LISTS[name]))
        part = table.select(GENE, *[(entry if n == name else F.lit(None).cast(LISTS[n])).alias(n) for n in LISTS])
        entries = part if entries is None else entries.unionByName(part)
    return entries.groupBy(GENE).agg(*[F.sort_array(F.collect_list(n)).alias(n) for n in LISTS])


GENE_EXPRESSION_DOCUMENTS_SQL = over_summary("""
, r AS (SELECT * FROM s WHERE isforgxd = 1 AND _marker_key IS NOT NULL),
types AS (
  SELECT _marker_key, list({'_assaytype_key': k, 'assaytype': t.assaytype, 'assays': n} ORDER BY k) AS v
  FROM (SELECT _marker_key, _assaytype_key AS k, count(DISTINCT _assay_key) AS n FROM r WHERE k IS NOT NULL GROUP BY ALL)
  LEFT JOIN gxd_assaytype t ON t._assaytype_key = k GROUP BY 1),
places AS (
  SELECT _marker_key, list({'_emapa_term_key': k, 'structure': t.term, 'expressed': e, 'stages': st} ORDER BY k) AS v
  FROM (SELECT _marker_key, _emapa_term_key AS k, max(expressed) AS e,
               coalesce(list_sort(list(DISTINCT _stage_key) FILTER (expressed = 1 AND _stage_key IS NOT NULL)), []) AS st
        FROM r WHERE k IS NOT NULL GROUP BY 1, 2)
  LEFT JOIN voc_term t ON t._term_key = k GROUP BY 1),
papers AS (
  SELECT _marker_key, list({'_refs_key': k, 'authors': b.authors, 'title': b.title, 'journal': b.journal, 'year': b.year} ORDER BY k) AS v
  FROM (SELECT DISTINCT _marker_key, _refs_key AS k FROM r WHERE k IS NOT NULL) LEFT JOIN bib_refs b ON b._refs_key = k GROUP BY 1)
SELECT g._marker_key, coalesce(types.v, []) AS assay_types, coalesce(places.v, []) AS structures, coalesce(papers.v, []) AS publications
FROM (SELECT DISTINCT _marker_key FROM r) g LEFT JOIN types USING (_marker_key) LEFT JOIN places USING (_marker_key) LEFT JOIN papers USING (_marker_key)
""")
