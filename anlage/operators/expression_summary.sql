-- The full expression summary, stated directly in SQL over the source tables.
-- Used as an independent statement of what the DataFrame build returns.
WITH
known_terms AS (
    SELECT _term_key, term FROM voc_term
),
specimens AS (
    SELECT s._specimen_key, s._assay_key, s._genotype_key, s.age, s.agemin, s.agemax,
           EXISTS (SELECT 1 FROM gxd_allelegenotype g
                   WHERE g._genotype_key = s._genotype_key
                     AND list_contains(g.relationship_category_keys, 1006)) AS has_driver
    FROM gxd_specimen s
    WHERE s._assay_key IN (SELECT _assay_key FROM gxd_assay)
),
usable_panes AS (
    SELECT _imagepane_key FROM img_imagepane
    WHERE _imagepane_key <> 0 AND _image_key <> 0 AND xdim <> 0
),
imaged_results AS (
    SELECT DISTINCT u._result_key
    FROM (SELECT _result_key, unnest(imagepane_keys) AS pane FROM gxd_insituresult) u
    JOIN usable_panes p ON p._imagepane_key = u.pane
),
insitu_obs AS (
    SELECT sp._assay_key, sp._genotype_key, sp.age, sp.agemin, sp.agemax, sp.has_driver,
           r._specimen_key, r._result_key, t.term AS strength, r.resultnote,
           l._emapa_term_key, l._stage_key,
           unnest(CASE WHEN r.celltype_keys IS NULL OR len(r.celltype_keys) = 0
                       THEN [NULL::BIGINT] ELSE r.celltype_keys END) AS _celltype_term_key,
           CASE WHEN ir._result_key IS NOT NULL THEN 1 ELSE 0 END AS imaged
    FROM gxd_insituresult r
    JOIN known_terms t ON t._term_key = r._strength_key
    JOIN specimens sp ON sp._specimen_key = r._specimen_key
    JOIN gxd_isresultstructure l ON l._result_key = r._result_key
    LEFT JOIN imaged_results ir ON ir._result_key = r._result_key
),
insitu_terms AS (
    SELECT _specimen_key, _emapa_term_key, _stage_key, _celltype_term_key, strength,
           min(_result_key) AS first_key
    FROM insitu_obs
    GROUP BY ALL
),
insitu_strength AS (
    SELECT _specimen_key, _emapa_term_key, _stage_key, _celltype_term_key,
           max(CASE WHEN strength IN ('Absent', 'Not Applicable') THEN 0 ELSE 1 END) AS expressed,
           string_agg(strength, ',' ORDER BY first_key) AS strength
    FROM insitu_terms
    GROUP BY ALL
),
insitu_rest AS (
    SELECT _specimen_key, _emapa_term_key, _stage_key, _celltype_term_key,
           any_value(_assay_key) AS _assay_key, any_value(_genotype_key) AS _genotype_key,
           any_value(age) AS age, any_value(agemin) AS agemin, any_value(agemax) AS agemax,
           bool_or(has_driver) AS has_driver,
           first(resultnote ORDER BY _result_key) AS note,
           max(imaged) AS imaged
    FROM insitu_obs
    GROUP BY ALL
),
insitu_rows AS (
    SELECT 0 AS branch, r._assay_key, r._genotype_key, r._emapa_term_key, r._celltype_term_key,
           r._stage_key, r._specimen_key, CAST(NULL AS BIGINT) AS _gellane_key,
           NULLIF(trim(r.note, ' '), '') AS resultnote, s.expressed, s.strength,
           r.age, r.agemin, r.agemax, r.has_driver, r.imaged
    FROM insitu_rest r
    JOIN insitu_strength s
      ON s._specimen_key = r._specimen_key
     AND s._emapa_term_key IS NOT DISTINCT FROM r._emapa_term_key
     AND s._stage_key IS NOT DISTINCT FROM r._stage_key
     AND s._celltype_term_key IS NOT DISTINCT FROM r._celltype_term_key
),
lanes AS (
    SELECT gl._gellane_key, gl._assay_key, gl._genotype_key, gl.age, gl.agemin, gl.agemax
    FROM gxd_gellane gl
    WHERE gl._gelcontrol_key IN (SELECT _term_key FROM voc_term WHERE term = 'No')
      AND gl._assay_key IN (SELECT _assay_key FROM gxd_assay)
),
gel_obs AS (
    SELECT l._gellane_key, l._assay_key, l._genotype_key, l.age, l.agemin, l.agemax,
           s._emapa_term_key, s._stage_key, b._gelband_key, t.term AS strength
    FROM lanes l
    JOIN gxd_gellanestructure s ON s._gellane_key = l._gellane_key
    JOIN gxd_gelband b ON b._gellane_key = l._gellane_key
    JOIN known_terms t ON t._term_key = b._strength_key
),
gel_terms AS (
    SELECT _gellane_key, _emapa_term_key, _stage_key, strength, min(_gelband_key) AS first_key,
           any_value(_assay_key) AS _assay_key, any_value(_genotype_key) AS _genotype_key,
           any_value(age) AS age, any_value(agemin) AS agemin, any_value(agemax) AS agemax
    FROM gel_obs
    GROUP BY _gellane_key, _emapa_term_key, _stage_key, strength
),
gel_rows AS (
    SELECT 1 AS branch, any_value(_assay_key) AS _assay_key, any_value(_genotype_key) AS _genotype_key,
           _emapa_term_key, CAST(NULL AS BIGINT) AS _celltype_term_key, _stage_key,
           CAST(NULL AS BIGINT) AS _specimen_key, _gellane_key, CAST(NULL AS VARCHAR) AS resultnote,
           max(CASE WHEN strength IN ('Absent', 'Not Applicable') THEN 0 ELSE 1 END) AS expressed,
           string_agg(strength, ',' ORDER BY first_key) AS strength,
           any_value(age) AS age, any_value(agemin) AS agemin, any_value(agemax) AS agemax,
           false AS has_driver, CAST(NULL AS INTEGER) AS imaged
    FROM gel_terms
    GROUP BY _gellane_key, _emapa_term_key, _stage_key
),
all_rows AS (
    SELECT * FROM insitu_rows
    UNION ALL BY NAME
    SELECT * FROM gel_rows
),
chosen_rows AS (
    SELECT * FROM all_rows
),
assay_flags AS (
    SELECT r._assay_key,
           max(CASE WHEN r.branch = 1 THEN 1 END) AS has_gel,
           max(CASE WHEN r.branch = 0 THEN r.imaged END) AS insitu_flag
    FROM chosen_rows r
    GROUP BY r._assay_key
),
assay_info AS (
    SELECT a._assay_key, a._refs_key, a._assaytype_key, a._marker_key,
           CASE WHEN f.has_gel = 1
                THEN CASE WHEN p._imagepane_key IS NOT NULL AND p._imagepane_key <> 0
                               AND p._image_key <> 0 AND p.xdim <> 0 THEN 1 ELSE 0 END
                ELSE f.insitu_flag END AS hasimage
    FROM gxd_assay a
    JOIN assay_flags f ON f._assay_key = a._assay_key
    LEFT JOIN img_imagepane p ON p._imagepane_key = a._imagepane_key
)
SELECT
    CAST(row_number() OVER (ORDER BY floor(r._assay_key / 1000.0), r.branch, r._assay_key,
                                     coalesce(r._specimen_key, r._gellane_key),
                                     r._emapa_term_key NULLS FIRST, r._stage_key NULLS FIRST,
                                     r._celltype_term_key NULLS FIRST) AS BIGINT) AS _expression_key,
    r._assay_key, a._refs_key, a._assaytype_key, r._genotype_key, a._marker_key,
    r._emapa_term_key, r._celltype_term_key, r._stage_key, r._specimen_key, r._gellane_key,
    r.resultnote, CAST(r.expressed AS INTEGER) AS expressed, r.strength, r.age,
    coalesce(r.agemin, -1.0) AS agemin, coalesce(r.agemax, -1.0) AS agemax,
    CAST(CASE WHEN a._assaytype_key IN (10, 11) THEN 1
              WHEN a._assaytype_key = 9 AND r.branch = 0 AND r.has_driver THEN 1
              ELSE 0 END AS INTEGER) AS isrecombinase,
    CAST(CASE WHEN a._assaytype_key IN (10, 11) THEN 0 ELSE 1 END AS INTEGER) AS isforgxd,
    CAST(a.hasimage AS INTEGER) AS hasimage,
    current_date AS creation_date,
    current_date AS modification_date
FROM chosen_rows r
JOIN assay_info a ON a._assay_key = r._assay_key
