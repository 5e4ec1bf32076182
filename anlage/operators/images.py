"""Which genes and structures an image shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.functions.columns import expressed_flag
from anlage.operators.observations import gel_sample_lanes, known_bands, pane_usability, strength_terms
from anlage.operators.sql import over_summary
from anlage.rules import DEFAULT_RULES, Rules
from anlage.sources.catalog import Sources


def expression_image_index(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per image, gene and structure seen together on a usable pane.

    In-situ results are shown on the panes they list, gel bands on their assay's
    pane. ``stages`` and ``imagepane_keys`` (the image's panes) are in rising order;
    ``expressed`` is 1 if any of these observations shows expression. A missing gene
    or structure is a value like any other.
    """
    seen = F.max(expressed_flag(F.col("strength"), rules)).alias("expressed")
    assays = src.gxd_assay.select("_assay_key", "_marker_key")
    results = (
        src.gxd_insituresult.select("_result_key", "_specimen_key", "_strength_key", F.explode(F.array_distinct("imagepane_keys")).alias("_imagepane_key"))
        .join(strength_terms(src), "_strength_key")
        .join(src.gxd_specimen.select("_specimen_key", "_assay_key"), "_specimen_key")
        .join(assays, "_assay_key")
        .join(src.gxd_isresultstructure, "_result_key")
    )
    lanes = known_bands(src).join(gel_sample_lanes(src, rules), "_gellane_key").groupBy("_gellane_key", "_assay_key").agg(seen)
    bands = lanes.join(src.gxd_assay.select("_assay_key", "_marker_key", "_imagepane_key"), "_assay_key").join(src.gxd_gellanestructure, "_gellane_key")
    group = ["_imagepane_key", "_marker_key", "_emapa_term_key", "_stage_key"]
    shown = results.groupBy(*group).agg(seen).unionByName(bands.select(*group, "expressed"))
    panes = pane_usability(src).where("usable = 1").select("_imagepane_key", "_image_key")
    sets = [F.array_sort(F.collect_set(c)).alias(name) for c, name in (("_stage_key", "stages"), ("_imagepane_key", "imagepane_keys"))]
    return shown.join(panes, "_imagepane_key").groupBy("_image_key", "_marker_key", "_emapa_term_key").agg(*sets, F.max("expressed").alias("expressed"))


EXPRESSION_IMAGE_INDEX_SQL = over_summary("""
, shown AS (
  SELECT a._marker_key, l._emapa_term_key, l._stage_key, t.term, unnest(r.imagepane_keys) AS pane
  FROM gxd_insituresult r JOIN voc_term t ON t._term_key = r._strength_key
  JOIN gxd_specimen p ON p._specimen_key = r._specimen_key JOIN gxd_assay a ON a._assay_key = p._assay_key
  JOIN gxd_isresultstructure l ON l._result_key = r._result_key
  UNION ALL
  SELECT a._marker_key, l._emapa_term_key, l._stage_key, t.term, a._imagepane_key
  FROM gxd_gelband b JOIN voc_term t ON t._term_key = b._strength_key JOIN gxd_gellane g ON g._gellane_key = b._gellane_key
  JOIN voc_term c ON c._term_key = g._gelcontrol_key AND c.term = 'No' JOIN gxd_assay a ON a._assay_key = g._assay_key
  JOIN gxd_gellanestructure l ON l._gellane_key = g._gellane_key
)
SELECT i._image_key, _marker_key, _emapa_term_key,
       coalesce(list_sort(list(DISTINCT _stage_key) FILTER (_stage_key IS NOT NULL)), []) AS stages,
       list_sort(list(DISTINCT pane)) AS imagepane_keys,
       CAST(max(CASE WHEN term IN ('Absent', 'Not Applicable') THEN 0 ELSE 1 END) AS INTEGER) AS expressed
FROM shown JOIN img_imagepane i ON i._imagepane_key = pane AND i._imagepane_key <> 0 AND i._image_key <> 0 AND i.xdim <> 0
GROUP BY i._image_key, _marker_key, _emapa_term_key
""")
