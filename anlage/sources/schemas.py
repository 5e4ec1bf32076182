"""Declared schemas of the source tables.

Every source is read with one of these schemas rather than an inferred one,
so a changed upstream file fails loudly instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_KEY = LongType()
_KEYS = ArrayType(LongType(), True)

SCHEMAS: dict[str, StructType] = {
    "gxd_assaytype": _schema(
        ("_assaytype_key", _KEY), ("assaytype", StringType()), ("isgelassay", IntegerType())
    ),
    "voc_term": _schema(("_term_key", _KEY), ("_vocab_key", _KEY), ("term", StringType())),
    "gxd_assay": _schema(
        ("_assay_key", _KEY),
        ("_refs_key", _KEY),
        ("_assaytype_key", _KEY),
        ("_marker_key", _KEY),
        ("_imagepane_key", _KEY),
        ("_reportergene_key", _KEY),
    ),
    "gxd_specimen": _schema(
        ("_specimen_key", _KEY),
        ("_assay_key", _KEY),
        ("_genotype_key", _KEY),
        ("specimenlabel", StringType()),
        ("age", StringType()),
        ("agemin", DoubleType()),
        ("agemax", DoubleType()),
        ("sex", StringType()),
    ),
    "gxd_insituresult": _schema(
        ("_result_key", _KEY),
        ("_specimen_key", _KEY),
        ("_strength_key", _KEY),
        ("resultnote", StringType()),
        ("sequencenum", IntegerType()),
        ("celltype_keys", _KEYS),
        ("imagepane_keys", _KEYS),
    ),
    "gxd_isresultstructure": _schema(
        ("_result_key", _KEY), ("_emapa_term_key", _KEY), ("_stage_key", _KEY)
    ),
    "gxd_gellane": _schema(
        ("_gellane_key", _KEY),
        ("_assay_key", _KEY),
        ("_genotype_key", _KEY),
        ("_gelcontrol_key", _KEY),
        ("lanelabel", StringType()),
        ("age", StringType()),
        ("agemin", DoubleType()),
        ("agemax", DoubleType()),
        ("sex", StringType()),
    ),
    "gxd_gellanestructure": _schema(
        ("_gellane_key", _KEY), ("_emapa_term_key", _KEY), ("_stage_key", _KEY)
    ),
    "gxd_gelband": _schema(
        ("_gelband_key", _KEY),
        ("_gellane_key", _KEY),
        ("_strength_key", _KEY),
        ("bandsize", DoubleType()),
    ),
    "img_imagepane": _schema(
        ("_imagepane_key", _KEY),
        ("_image_key", _KEY),
        ("panelabel", StringType()),
        ("xdim", IntegerType()),
    ),
    "gxd_allelegenotype": _schema(
        ("_genotype_key", _KEY),
        ("_allele_key", _KEY),
        ("sequencenum", IntegerType()),
        ("relationship_category_keys", _KEYS),
    ),
    "assay_changes": _schema(
        ("change_id", _KEY),
        ("_assay_key", _KEY),
        ("operation", StringType()),
        ("source_table", StringType()),
        ("changed_at", TimestampType()),
        ("logged_at", TimestampType()),
    ),
}

# Tables the expression summary is built from (the change feed is separate).
SOURCE_TABLES: tuple[str, ...] = (
    "gxd_assaytype",
    "voc_term",
    "gxd_assay",
    "gxd_specimen",
    "gxd_insituresult",
    "gxd_isresultstructure",
    "gxd_gellane",
    "gxd_gellanestructure",
    "gxd_gelband",
    "img_imagepane",
    "gxd_allelegenotype",
)

# Reference tables beside the assay data: the anatomy hierarchy (a child
# structure is a part of its parent) and the publications.
REFERENCE_SCHEMAS: dict[str, StructType] = {
    "voc_termedge": _schema(("_parent_term_key", _KEY), ("_child_term_key", _KEY)),
    "bib_refs": _schema(
        ("_refs_key", _KEY),
        ("authors", StringType()),
        ("title", StringType()),
        ("journal", StringType()),
        ("year", IntegerType()),
        ("volume", StringType()),
        ("pages", StringType()),
    ),
}
