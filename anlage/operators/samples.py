"""Sample-level lookups: driver genotypes, classification flags, lanes, notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.functions.columns import is_for_gxd, is_recombinase
from anlage.operators.observations import driver_genotypes, sample_lanes, with_driver_flag
from anlage.rules import DEFAULT_RULES, Rules
from anlage.sources.catalog import Sources


def genotype_has_driver(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each genotype used by a specimen or lane, with a 0/1 driver flag."""
    used = (
        src.gxd_specimen.select("_genotype_key")
        .unionByName(src.gxd_gellane.select("_genotype_key"))
        .where(F.col("_genotype_key").isNotNull())
        .distinct()
    )
    drivers = driver_genotypes(src, rules).withColumn("_driver", F.lit(1))
    return used.join(drivers, "_genotype_key", "left").select(
        "_genotype_key", F.coalesce("_driver", F.lit(0)).cast("int").alias("has_driver")
    )


GENOTYPE_HAS_DRIVER_SQL = """
SELECT g._genotype_key,
       CAST(EXISTS (SELECT 1 FROM gxd_allelegenotype a WHERE a._genotype_key = g._genotype_key
                    AND list_contains(a.relationship_category_keys, 1006)) AS INTEGER) AS has_driver
FROM (SELECT _genotype_key FROM gxd_specimen UNION SELECT _genotype_key FROM gxd_gellane) g
WHERE g._genotype_key IS NOT NULL
"""


def sample_classification_flags(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per specimen and lane of an existing assay: isforgxd and isrecombinase."""
    assays = src.gxd_assay.select("_assay_key", "_assaytype_key")
    specimens = with_driver_flag(
        src.gxd_specimen.select(F.lit("specimen").alias("kind"), F.col("_specimen_key").alias("sample_key"),
                                "_assay_key", "_genotype_key"),
        src,
        rules,
    )
    lanes = src.gxd_gellane.select(
        F.lit("lane").alias("kind"), F.col("_gellane_key").alias("sample_key"), "_assay_key", "_genotype_key",
        F.lit(False).alias("has_driver"),
    )
    samples = specimens.unionByName(lanes).join(assays, "_assay_key")
    return samples.select(
        "kind",
        "sample_key",
        "_assay_key",
        is_for_gxd(F.col("_assaytype_key"), rules).alias("isforgxd"),
        is_recombinase(F.col("_assaytype_key"), F.col("kind") == "specimen", F.col("has_driver"), rules).alias(
            "isrecombinase"
        ),
    )


SAMPLE_CLASSIFICATION_FLAGS_SQL = """
SELECT x.kind, x.sample_key, x._assay_key,
       CAST(CASE WHEN a._assaytype_key IN (10, 11) THEN 0 ELSE 1 END AS INTEGER) AS isforgxd,
       CAST(CASE WHEN a._assaytype_key IN (10, 11) THEN 1
                 WHEN a._assaytype_key = 9 AND x.kind = 'specimen'
                      AND EXISTS (SELECT 1 FROM gxd_allelegenotype g WHERE g._genotype_key = x._genotype_key
                                  AND list_contains(g.relationship_category_keys, 1006)) THEN 1
                 ELSE 0 END AS INTEGER) AS isrecombinase
FROM (SELECT 'specimen' AS kind, _specimen_key AS sample_key, _assay_key, _genotype_key FROM gxd_specimen
      UNION ALL SELECT 'lane', _gellane_key, _assay_key, _genotype_key FROM gxd_gellane) x
JOIN gxd_assay a ON a._assay_key = x._assay_key
"""


def sample_gel_lanes(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gel lanes that are real samples (control term exactly 'No')."""
    return sample_lanes(src, rules).select(
        "_gellane_key", "_assay_key", "_genotype_key", "age", "agemin", "agemax", "sex"
    )


SAMPLE_GEL_LANES_SQL = """
SELECT _gellane_key, _assay_key, _genotype_key, age, agemin, agemax, sex FROM gxd_gellane
WHERE _gelcontrol_key IN (SELECT _term_key FROM voc_term WHERE term = 'No')
"""


def note_keyword_search(src: Sources, word: str) -> DataFrame:
    """Results whose note contains ``word``, both compared in lower case."""
    return src.gxd_insituresult.where(
        F.contains(F.lower(F.col("resultnote")), F.lower(F.lit(word)))
    ).select("_result_key", "_specimen_key", "resultnote")


NOTE_KEYWORD_SEARCH_SQL = """
SELECT _result_key, _specimen_key, resultnote FROM gxd_insituresult
WHERE contains(lower(resultnote), lower('probe'))
"""
