"""Observation-level building blocks: lookups, filters and the two extracts.

An observation is an in-situ result or a gel band. The in-situ branch is
assay -> specimen -> result -> (strength term, structure links, cell types,
image panes); the gel branch is assay -> sample lane -> (structure links,
bands -> strength term) with the assay's own image pane.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anlage.functions.columns import is_true, trimmed_note, usable_pane
from anlage.rules import DEFAULT_RULES, Rules
from anlage.sources.catalog import Sources

# The planner broadcasts the fixed vocabularies (voc_term, gxd_assaytype) by their file
# statistics. Tables that grow with the assays are joined as ``growing`` ones, and adaptive
# execution splits their skewed partitions (hot genotypes, structures) at run time.


def growing(rows: DataFrame) -> DataFrame:
    """``rows`` for a join that sorts and merges.

    A Parquet file of keys is many times smaller than its rows in memory. Going by the
    file, the planner would broadcast several such tables at once through the driver.
    """
    return rows.hint("merge")


def strength_terms(src: Sources) -> DataFrame:
    """Strength key -> term text, for an inner join that drops unknown keys."""
    terms = src.voc_term.where(F.col("_term_key").isNotNull()).select(
        F.col("_term_key").alias("_strength_key"), F.col("term").alias("strength")
    )
    return terms


def assay_types(src: Sources) -> DataFrame:
    """Assay type key -> name and gel flag."""
    return src.gxd_assaytype.select("_assaytype_key", "assaytype", "isgelassay")


def sample_control_keys(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gel control keys whose term is exactly the sample-lane term."""
    return src.voc_term.where(F.col("term") == F.lit(rules.sample_lane_control)).select(
        F.col("_term_key").alias("_gelcontrol_key")
    )


def sample_lanes(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gel lanes that are real samples: control term exactly 'No'."""
    return src.gxd_gellane.join(sample_control_keys(src, rules), "_gelcontrol_key", "left_semi")


def pane_usability(src: Sources) -> DataFrame:
    """One row per image pane with its image attributes and a 0/1 usable flag."""
    panes = src.img_imagepane
    return panes.select(
        "_imagepane_key",
        "_image_key",
        "xdim",
        usable_pane(F.col("_imagepane_key"), F.col("_image_key"), F.col("xdim"))
        .cast("int")
        .alias("usable"),
    )


def driver_genotypes(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct genotypes with an allele that is the first object of a driver
    relationship. Repeated rows collapse."""
    return (
        src.gxd_allelegenotype.where(
            is_true(F.array_contains("relationship_category_keys", F.lit(rules.driver_category)))
        )
        .select("_genotype_key")
        .where(F.col("_genotype_key").isNotNull())
        .distinct()
    )


def driver_alleles(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct pairs of a genotype and an allele of it that drives a gene."""
    is_driver = is_true(F.array_contains("relationship_category_keys", F.lit(rules.driver_category)))
    pairs = src.gxd_allelegenotype.where(is_driver).select("_genotype_key", "_allele_key")
    return pairs.dropna().distinct()


def with_driver_flag(samples: DataFrame, src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add boolean ``has_driver`` to rows carrying ``_genotype_key``.

    A left join to the distinct driver genotypes, so it never fans out. The
    driver set is broadcast when its measured size allows; otherwise the
    shuffle join relies on adaptive skew splitting for hot genotypes.
    """
    drivers = driver_genotypes(src, rules).withColumn("_driver", F.lit(True))
    return samples.join(growing(drivers), "_genotype_key", "left").select(
        *[F.col(c) for c in samples.columns], is_true(F.col("_driver")).alias("has_driver")
    )


def of_assays(rows: DataFrame, keys: DataFrame, named: bool = True) -> DataFrame:
    """``rows`` of the assays in ``keys`` or, unless ``named``, of all others.

    Every task gets the list of assays, so the rows, which are many and wide, are not
    shuffled. One number of 64 bits tells which of 64 successive keys are listed.
    """

    def word(key: Column) -> Column:
        return F.shiftright(key, 6)

    def bit(key: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(key, F.lit(64)).cast("int"))

    key = F.col("_assay_key")
    words = keys.where(key.isNotNull()).groupBy(word(key).alias("_word")).agg(F.bit_or(bit(key)).alias("_listed"))
    marked = rows.withColumn("_word", word(key)).join(F.broadcast(words), "_word", "left")
    listed = is_true(F.col("_listed").bitwiseAND(bit(key)) != 0)
    return marked.where(listed if named else ~listed).select(*rows.columns)


def restrict(src: Sources, keys: DataFrame | None = None, key_range: tuple[int, int] | None = None) -> Sources:
    """Limit the sources to some assays.

    ``key_range`` is a half-open range ``[lo, hi)`` of assay keys and wins
    over ``keys``, a DataFrame with an ``_assay_key`` column. With neither,
    nothing is filtered. The assay, specimen and lane tables carry the assay
    key; results are limited to the specimens left, so that notes and image
    flags are worked out for these alone.
    """

    def limited(pick) -> Sources:
        specimens = pick(src.gxd_specimen)
        results = src.gxd_insituresult.join(growing(specimens.select("_specimen_key")), "_specimen_key", "left_semi")
        return src.with_tables(
            gxd_assay=pick(src.gxd_assay),
            gxd_specimen=specimens,
            gxd_gellane=pick(src.gxd_gellane),
            gxd_insituresult=results.select(*src.gxd_insituresult.columns),
        )

    if key_range is not None:
        lo, hi = key_range
        pred = (F.col("_assay_key") >= F.lit(lo)) & (F.col("_assay_key") < F.lit(hi))
        return limited(lambda table: table.where(pred))
    if keys is not None:
        return limited(lambda table: of_assays(table, keys))
    return src


def summarized_specimens(src: Sources) -> DataFrame:
    """Specimen key -> assay key, for specimens of existing assays."""
    return src.gxd_specimen.select("_specimen_key", "_assay_key").join(
        growing(src.gxd_assay.select("_assay_key")), "_assay_key", "left_semi"
    )


def insitu_specimens(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Specimens of existing assays with their attributes and driver flag."""
    specimens = src.gxd_specimen.join(
        growing(src.gxd_assay.select("_assay_key")), "_assay_key", "left_semi"
    ).select("_specimen_key", "_assay_key", "_genotype_key", "age", "agemin", "agemax")
    return with_driver_flag(specimens, src, rules)


def contributing_results(src: Sources, specimens: DataFrame) -> DataFrame:
    """In-situ results of ``specimens`` whose strength key is known to the
    vocabulary, with the specimens' columns; a structure link is still to be
    joined."""
    results = src.gxd_insituresult.select(
        "_result_key", "_specimen_key", "_strength_key", "resultnote", "celltype_keys", "imagepane_keys"
    ).join(strength_terms(src), "_strength_key")
    return results.drop("_strength_key").join(growing(specimens), "_specimen_key")


def result_image_flags(results: DataFrame, src: Sources) -> DataFrame:
    """``_result_key`` of results that list at least one usable pane.

    Explodes only the pane lists, joins them to the usable panes and keeps
    each result once, so a result with many panes adds a single row.
    """
    listed = results.select("_result_key", F.explode("imagepane_keys").alias("_imagepane_key")).where(
        F.col("_imagepane_key").isNotNull()
    )
    usable = pane_usability(src).where(F.col("usable") == 1).select("_imagepane_key")
    return listed.join(growing(usable), "_imagepane_key", "left_semi").select("_result_key").distinct()


def insitu_observation_extract(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per contributing result x structure link x pane element x cell
    type element, with sample, assay and pane attributes.

    Repeated links and list elements repeat rows; a NULL or empty list gives
    one NULL. This is the flat input the summary collapses.

    Assays are joined to the specimens and panes to the results, so that the flat
    rows, which are many and wide, are not shuffled themselves.
    """
    links = src.gxd_isresultstructure.select("_result_key", "_emapa_term_key", "_stage_key")
    assays = src.gxd_assay.select("_assay_key", "_refs_key", "_assaytype_key", "_marker_key")
    results = contributing_results(src, insitu_specimens(src, rules).join(assays, "_assay_key"))
    listed = src.gxd_insituresult.select("_result_key", F.explode(F.array_distinct("imagepane_keys")).alias("_imagepane_key"))
    images = listed.join(src.img_imagepane.select("_imagepane_key", "_image_key", "xdim"), "_imagepane_key").groupBy("_result_key").agg(
        F.collect_list(F.struct("_imagepane_key", "_image_key", "xdim")).alias("_images")
    )
    flat = (
        results.join(links, "_result_key")
        .join(images, "_result_key", "left")
        .withColumn("_imagepane_key", F.explode_outer("imagepane_keys"))
        .withColumn("_celltype_term_key", F.explode_outer("celltype_keys"))
        .withColumn("_image", F.explode_outer(F.filter("_images", lambda i: i["_imagepane_key"] == F.col("_imagepane_key"))))
        .withColumns({c: F.col(f"_image.{c}") for c in ("_image_key", "xdim")})
    )
    return flat.select(
        "_assay_key",
        "_refs_key",
        "_assaytype_key",
        "_marker_key",
        "_specimen_key",
        "_genotype_key",
        "_result_key",
        "strength",
        trimmed_note(F.col("resultnote")).alias("resultnote"),
        "_emapa_term_key",
        "_stage_key",
        "_celltype_term_key",
        "_imagepane_key",
        "_image_key",
        "xdim",
        "age",
        "agemin",
        "agemax",
        "has_driver",
    )


def known_bands(src: Sources) -> DataFrame:
    """Gel bands whose strength key is known, with the term text."""
    return src.gxd_gelband.select("_gelband_key", "_gellane_key", "_strength_key").join(
        strength_terms(src), "_strength_key"
    )


def gel_sample_lanes(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sample lanes of existing assays with the lane attributes."""
    return sample_lanes(src, rules).join(
        growing(src.gxd_assay.select("_assay_key")), "_assay_key", "left_semi"
    ).select("_gellane_key", "_assay_key", "_genotype_key", "age", "agemin", "agemax")


def assay_panes(src: Sources) -> DataFrame:
    """Each assay's own image pane resolved, with its 0/1 usable flag."""
    panes = pane_usability(src)
    return (
        src.gxd_assay.select("_assay_key", "_imagepane_key")
        .join(panes.select("_imagepane_key", "_image_key", "xdim", "usable"), "_imagepane_key", "left")
        .select(
            "_assay_key",
            "_imagepane_key",
            "_image_key",
            "xdim",
            F.coalesce(F.col("usable"), F.lit(0)).alias("pane_usable"),
        )
    )


def gel_observation_extract(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per sample lane x structure link x band with a known strength,
    with lane and assay attributes and the assay's pane. Repeated links
    repeat rows."""
    lanes = gel_sample_lanes(src, rules)
    links = src.gxd_gellanestructure.select("_gellane_key", "_emapa_term_key", "_stage_key")
    assays = src.gxd_assay.select("_assay_key", "_refs_key", "_assaytype_key", "_marker_key")
    flat = (
        lanes.join(known_bands(src), "_gellane_key")
        .join(links, "_gellane_key")
        .join(assays, "_assay_key")
        .join(assay_panes(src).drop("pane_usable"), "_assay_key", "left")
    )
    return flat.select(
        "_assay_key",
        "_refs_key",
        "_assaytype_key",
        "_marker_key",
        "_gellane_key",
        "_genotype_key",
        "_gelband_key",
        "strength",
        "_emapa_term_key",
        "_stage_key",
        "_imagepane_key",
        "_image_key",
        "xdim",
        "age",
        "agemin",
        "agemax",
    )


def result_cell_types(src: Sources) -> DataFrame:
    """One row per distinct (result, cell type element) with the term text."""
    pairs = (
        src.gxd_insituresult.select("_result_key", F.explode("celltype_keys").alias("_celltype_term_key"))
        .where(F.col("_celltype_term_key").isNotNull())
        .distinct()
    )
    terms = src.voc_term.select(F.col("_term_key").alias("_celltype_term_key"), F.col("term").alias("celltype"))
    return pairs.join(terms, "_celltype_term_key", "left").select(
        "_result_key", "_celltype_term_key", "celltype"
    )


def result_image_panes(src: Sources) -> DataFrame:
    """One row per distinct (result, listed pane) resolved to its image."""
    pairs = (
        src.gxd_insituresult.select("_result_key", F.explode("imagepane_keys").alias("_imagepane_key"))
        .where(F.col("_imagepane_key").isNotNull())
        .distinct()
    )
    return pairs.join(pane_usability(src), "_imagepane_key", "left").select(
        "_result_key",
        "_imagepane_key",
        "_image_key",
        "xdim",
        F.coalesce(F.col("usable"), F.lit(0)).alias("usable"),
    )


def assay_reporter_gene(src: Sources) -> DataFrame:
    """Each assay with its reporter gene term (NULL when absent or unknown)."""
    terms = src.voc_term.select(F.col("_term_key").alias("_reportergene_key"), F.col("term").alias("reportergene"))
    return src.gxd_assay.select("_assay_key", "_reportergene_key").join(
        terms, "_reportergene_key", "left"
    ).select("_assay_key", "_reportergene_key", "reportergene")


PANE_USABLE_IMAGE_SQL = """
SELECT _imagepane_key,
       CAST(CASE WHEN _imagepane_key <> 0 AND _image_key <> 0 AND xdim <> 0 THEN 1 ELSE 0 END AS INTEGER) AS usable
FROM img_imagepane
"""

RESULT_CELL_TYPES_SQL = """
SELECT DISTINCT r._result_key, r.c AS _celltype_term_key, t.term AS celltype
FROM (SELECT _result_key, unnest(celltype_keys) AS c FROM gxd_insituresult) r
LEFT JOIN voc_term t ON t._term_key = r.c
WHERE r.c IS NOT NULL
"""

RESULT_IMAGE_PANES_SQL = """
SELECT DISTINCT r._result_key, r.p AS _imagepane_key, ip._image_key, ip.xdim,
       CAST(CASE WHEN ip._imagepane_key IS NOT NULL AND ip._imagepane_key <> 0 AND ip._image_key <> 0
                      AND ip.xdim <> 0 THEN 1 ELSE 0 END AS INTEGER) AS usable
FROM (SELECT _result_key, unnest(imagepane_keys) AS p FROM gxd_insituresult) r
LEFT JOIN img_imagepane ip ON ip._imagepane_key = r.p
WHERE r.p IS NOT NULL
"""

ASSAY_REPORTER_GENE_SQL = """
SELECT a._assay_key, a._reportergene_key, t.term AS reportergene
FROM gxd_assay a LEFT JOIN voc_term t ON t._term_key = a._reportergene_key
"""

INSITU_OBSERVATION_EXTRACT_SQL = """
SELECT a._assay_key, a._refs_key, a._assaytype_key, a._marker_key, sp._specimen_key, sp._genotype_key,
       r._result_key, t.term AS strength, NULLIF(trim(r.resultnote, ' '), '') AS resultnote,
       l._emapa_term_key, l._stage_key, c.ct AS _celltype_term_key, p.pane AS _imagepane_key,
       ip._image_key, ip.xdim, sp.age, sp.agemin, sp.agemax,
       EXISTS (SELECT 1 FROM gxd_allelegenotype g WHERE g._genotype_key = sp._genotype_key
               AND list_contains(g.relationship_category_keys, 1006)) AS has_driver
FROM gxd_insituresult r
JOIN voc_term t ON t._term_key = r._strength_key
JOIN gxd_specimen sp ON sp._specimen_key = r._specimen_key
JOIN gxd_assay a ON a._assay_key = sp._assay_key
JOIN gxd_isresultstructure l ON l._result_key = r._result_key,
LATERAL (SELECT unnest(CASE WHEN r.imagepane_keys IS NULL OR len(r.imagepane_keys) = 0
                            THEN [NULL::BIGINT] ELSE r.imagepane_keys END) AS pane) p,
LATERAL (SELECT unnest(CASE WHEN r.celltype_keys IS NULL OR len(r.celltype_keys) = 0
                            THEN [NULL::BIGINT] ELSE r.celltype_keys END) AS ct) c
LEFT JOIN img_imagepane ip ON ip._imagepane_key = p.pane
"""

GEL_OBSERVATION_EXTRACT_SQL = """
SELECT a._assay_key, a._refs_key, a._assaytype_key, a._marker_key, gl._gellane_key, gl._genotype_key,
       b._gelband_key, t.term AS strength, l._emapa_term_key, l._stage_key, a._imagepane_key,
       ip._image_key, ip.xdim, gl.age, gl.agemin, gl.agemax
FROM gxd_gellane gl
JOIN gxd_assay a ON a._assay_key = gl._assay_key
JOIN gxd_gellanestructure l ON l._gellane_key = gl._gellane_key
JOIN gxd_gelband b ON b._gellane_key = gl._gellane_key
JOIN voc_term t ON t._term_key = b._strength_key
LEFT JOIN img_imagepane ip ON ip._imagepane_key = a._imagepane_key
WHERE gl._gelcontrol_key IN (SELECT _term_key FROM voc_term WHERE term = 'No')
"""
