"""A small hand-built set of source tables and the summary it must produce.

The rows are made up for the tests; each one pins down a rule of the
summary (see the comments beside the expected rows).
"""

from __future__ import annotations

import datetime as dt

from anlage.sources.catalog import Sources
from anlage.sources.schemas import SCHEMAS

RUN_DATE = dt.date(2026, 5, 4)

ROWS = {
    "gxd_assay": [
        (1, 901, 1, 801, None, None),
        (2, 901, 9, 802, None, 30),
        (3, 902, 10, 803, 11, None),
        (4, 902, 2, 804, 11, None),
        (5, 903, 1, 805, None, None),
        (999, 903, 11, 806, None, None),
        (1000, 903, 1, 807, 12, None),
    ],
    "gxd_assaytype": [(1, "RNA in situ", 0), (2, "Northern blot", 1), (9, "knock in", 0), (10, "transgenic", 0),
                      (11, "recombinase", 0)],
    "gxd_specimen": [
        (101, 1, 50, None, "E10.5", 10.5, 10.5, "F"),
        (102, 1, 50, None, "adult", None, None, "M"),
        (201, 2, 51, None, "E12-14", 12.0, 14.0, "F"),
        (202, 2, 52, None, "E12-14", 12.0, 14.0, "F"),
        (301, 3, 50, None, "E9", 9.0, None, "M"),
        (501, 5, 50, None, "E9", 9.0, 9.0, "M"),
        (601, 999, 50, None, "E0", 0.0, 0.0, "M"),
        (701, 1000, 50, None, "E9", 9.0, 9.0, "F"),
    ],
    "gxd_insituresult": [
        (1, 101, 4, None, 1, None, None),
        (2, 101, 1, "second", 2, None, [11, 12]),
        (3, 101, 4, "third", 3, [], None),
        (4, 102, 1, "  padded  ", 1, None, None),
        (5, 102, 2, None, 2, None, None),
        (6, 201, 3, "a#b?", 1, [61, 62, 61], [12, 13]),
        (7, 202, 6, None, 1, None, [14, 15]),
        (8, 301, 5, "5' end", 1, None, None),
        (9, 301, 3, None, 2, None, [11]),
        (10, 501, 3, None, 1, None, None),
        (11, 601, 2, "   ", 1, None, None),
        (12, 701, 3, None, 1, None, [11]),
        (13, 501, 99, None, 2, None, None),
    ],
    "gxd_isresultstructure": [
        (1, 401, 17), (2, 401, 17), (3, 401, 17), (4, 402, 28), (5, 402, 28), (6, 401, 20), (6, 403, 20),
        (6, 403, 20), (7, 401, 20), (8, 404, 14), (11, 405, 1), (12, 401, 14), (13, 401, 14),
    ],
    "gxd_gellane": [
        (41, 4, 51, 20, None, "E15", 15.0, 15.0, "F"),
        (42, 4, 50, 21, None, "E15", 15.0, 15.0, "F"),
        (43, 4, 50, 20, None, "adult", None, None, "M"),
        (44, 4, 50, 20, None, "E15", 15.0, 15.0, "M"),
        (45, 1000, 50, 20, None, "E9", 9.0, 9.0, "F"),
    ],
    "gxd_gellanestructure": [(41, 401, 23), (41, 402, 23), (42, 401, 23), (43, 402, 28), (44, 401, 23), (45, 401, 14)],
    "gxd_gelband": [(1, 41, 5, None), (2, 41, 1, None), (3, 42, 3, None), (4, 43, 1, None), (5, 45, 4, None)],
    "img_imagepane": [(11, 1, None, 640), (12, 2, None, None), (13, 3, None, 0), (14, 99, None, None)],
    "voc_term": [
        (1, 163, "Absent"), (2, 163, "Not Applicable"), (3, 163, "Present"), (4, 163, "Weak"), (5, 163, "Strong"),
        (6, 163, "Ambiguous"), (20, 154, "No"), (21, 154, "Control"), (30, 11, "lacZ"),
    ],
    "gxd_allelegenotype": [(51, 71, 1, [1006]), (51, 72, 2, [1006, 1004]), (52, 73, 1, [1004])],
}

# key, assay, refs, type, genotype, marker, structure, cell type, stage, specimen, lane,
# note, expressed, strength, age, agemin, agemax, isrecombinase, isforgxd, hasimage
EXPECTED = [
    # three results merge; strengths in result order; the first result's NULL note wins
    (1, 1, 901, 1, 50, 801, 401, None, 17, 101, None, None, 1, "Weak,Absent", "E10.5", 10.5, 10.5, 0, 1, 1),
    # only negative strengths; NULL ages become -1; trimmed note; image from another specimen
    (2, 1, 901, 1, 50, 801, 402, None, 28, 102, None, "padded", 0, "Absent,Not Applicable", "adult", -1.0, -1.0, 0, 1, 1),
    # two structures x two cell types; a repeated link and a repeated cell type add nothing
    (3, 2, 901, 9, 51, 802, 401, 61, 20, 201, None, "a#b?", 1, "Present", "E12-14", 12.0, 14.0, 1, 1, 0),
    (4, 2, 901, 9, 51, 802, 401, 62, 20, 201, None, "a#b?", 1, "Present", "E12-14", 12.0, 14.0, 1, 1, 0),
    (5, 2, 901, 9, 51, 802, 403, 61, 20, 201, None, "a#b?", 1, "Present", "E12-14", 12.0, 14.0, 1, 1, 0),
    (6, 2, 901, 9, 51, 802, 403, 62, 20, 201, None, "a#b?", 1, "Present", "E12-14", 12.0, 14.0, 1, 1, 0),
    # knock-in type without a driver allele is not recombinase; Ambiguous counts as expressed
    (7, 2, 901, 9, 52, 802, 401, None, 20, 202, None, None, 1, "Ambiguous", "E12-14", 12.0, 14.0, 0, 1, 0),
    # reporter type; neither the assay pane nor a structure-less result gives an image
    (8, 3, 902, 10, 50, 803, 404, None, 14, 301, None, "5' end", 1, "Strong", "E9", 9.0, -1.0, 1, 0, 0),
    # last key of bucket 0; age 0 stays 0; a blank note becomes NULL
    (9, 999, 903, 11, 50, 806, 405, None, 1, 601, None, None, 0, "Not Applicable", "E0", 0.0, 0.0, 1, 0, 0),
    # gel rows follow the bucket's in-situ rows; control lane 42 and band-less lane 44 drop out
    (10, 4, 902, 2, 51, 804, 401, None, 23, None, 41, None, 1, "Strong,Absent", "E15", 15.0, 15.0, 0, 1, 1),
    (11, 4, 902, 2, 51, 804, 402, None, 23, None, 41, None, 1, "Strong,Absent", "E15", 15.0, 15.0, 0, 1, 1),
    (12, 4, 902, 2, 50, 804, 402, None, 28, None, 43, None, 0, "Absent", "adult", -1.0, -1.0, 0, 1, 1),
    # first key of bucket 1; the gel image flag (0) decides for an assay with both kinds
    (13, 1000, 903, 1, 50, 807, 401, None, 14, 701, None, None, 1, "Present", "E9", 9.0, 9.0, 0, 1, 0),
    (14, 1000, 903, 1, 50, 807, 401, None, 14, None, 45, None, 1, "Weak", "E9", 9.0, 9.0, 0, 1, 0),
]


def golden_sources(spark, **overrides) -> Sources:
    """The golden tables as DataFrames; ``overrides`` replace some rows."""
    frames = {}
    for name in Sources.names():
        rows = overrides.get(name, ROWS[name])
        frames[name] = spark.createDataFrame(rows, SCHEMAS[name])
    return Sources(**frames)


def summary_tuples(df) -> list[tuple]:
    """The first 20 columns of summary rows, ordered by key."""
    cols = df.columns[:20]
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
