"""License notices in texts: MinHash retrieval over windows, exact containment.

A text is cut into windows of ``WINDOW`` words that overlap by half. Each window
and each stretch of a license template of that size is a set of word pairs with
``SAMPLES`` MinHash values, and any equal value makes a candidate. A notice of
three words, the shortest possible, shares 2 of 7 pairs with a window around it,
which is found with a probability of 1 - (5/7) ** 16 = 99.5 %; one of five words
or more is missed less than once in 7000. A candidate counts when the text
around it holds at least ``CONTAINED`` of the template's word pairs, unless
another template fits better and explains all of these pairs.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, SAMPLES, CONTAINED = 8, 16, 0.8

#: Notices by license identifier, as the licenses' own texts give them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-4.0": ["licensed under a Creative Commons Attribution 4.0 International License"],
    "all-rights-reserved": ["All rights reserved"],
}
_GNU = {"GPL": ("General", "2.0", "3.0"), "LGPL": ("Lesser General", "2.1", "3.0"), "AGPL": ("Affero General", "3.0")}
_MORE = {
    "MIT": ["Licensed under the MIT License"],
    "BSD": ["Licensed under the BSD License"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
    ],
    "ISC": [
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "released under CC0 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "released under the Unlicense"],
}
for _name, (_title, *_versions) in _GNU.items():
    for _version in _versions:
        _short = _version.removesuffix(".0")
        _MORE[f"{_name}-{_version}"] = [
            f"licensed under the GNU {_title} Public License, version {_short}",
            f"under the terms of the GNU {_title} Public License as published by the Free Software Foundation, either version {_short} of the License",
            f"under the terms of the GNU {_title} Public License as published by the Free Software Foundation; version {_short} of the License",
        ]
for _parts, _title in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial"}.items():
    for _version, _area in {"3.0": "Unported", "4.0": "International"}.items():
        _MORE[f"CC-{_parts}-{_version}"] = [
            f"Licensed under CC {_parts} {_version}",
            f"licensed under a Creative Commons {_title} {_version} {_area} License",
        ]
for _name, _texts in _MORE.items():
    _known = TEMPLATES.setdefault(_name, [])
    _known += [t for t in _texts if t not in _known]
#: Licenses whose SPDX identifiers differ from the names here.
_TAGS = {"BSD": ["BSD-2-Clause", "BSD-3-Clause"], "all-rights-reserved": []}
for _name, _texts in TEMPLATES.items():
    _texts += [f"SPDX-License-Identifier: {tag}" for tag in _TAGS.get(_name, [_name])]

_random = random.Random(8)
_MASKS = [_random.getrandbits(64) - (1 << 63) for _ in range(SAMPLES)]


def _pairs(text: Column) -> Column:
    """Hashes of the neighbouring word pairs of a text, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]++"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    following = F.slice(hashes, F.lit(2), F.greatest(F.size(hashes) - 1, F.lit(0)))
    return F.zip_with(F.slice(hashes, F.lit(1), F.size(following)), following, lambda a, b: F.xxhash64(a, b))


def _with_samples(sets: DataFrame, pairs: str) -> DataFrame:
    """A row for each of ``SAMPLES`` reorderings, with the set's least value as
    ``key``. The up to ``WINDOW - 1`` pairs become columns first, so one short
    compiled expression serves all reorderings."""
    items = [f"_{k}" for k in range(WINDOW - 1)]
    flat = sets.withColumns({item: F.get(pairs, F.lit(k)) for k, item in enumerate(items)}).drop(pairs)
    masks = F.explode(F.array(*map(F.lit, _MASKS))).alias("_mask")
    return flat.select("*", masks).withColumn("key", F.least(*(F.col(i).bitwiseXOR(F.col("_mask")) for i in items))).drop(*items, "_mask")


def license_notices(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Notices in ``docs`` (``doc_id``, ``text``), one row per text and template.

    Returns doc_id, license, template (its number in the license's list), word
    (where the first candidate window begins) and containment (share of the
    template's word pairs found). Of templates that differ in a word, such as a version,
    the one that fits better is returned. Texts of fewer than two words, null texts
    among them, have no notices. Of repeated rows one is returned.
    """
    spark, size = docs.sparkSession, WINDOW - 1
    known = spark.createDataFrame(
        [(name, number, text) for name, texts in templates.items() for number, text in enumerate(texts)],
        "license string, template int, text string",
    ).select("license", "template", F.array_distinct(_pairs(F.col("text"))).alias("theirs"), _pairs(F.col("text")).alias("pairs"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("pairs") - size + 1, F.lit(1)))
    pieces = known.select("license", "template", "theirs", F.explode(F.transform(starts, lambda i: F.slice("pairs", i, F.lit(size)))).alias("piece"))
    keys = _with_samples(pieces, "piece").distinct()

    step = WINDOW // 2
    around = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _pairs(F.coalesce("text", F.lit(""))).alias("pairs"))
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("pairs") - 1, F.lit(0)), F.lit(step)),
        lambda i: F.struct(
            i.alias("word"),
            F.slice("pairs", i + 1, F.lit(size)).alias("inside"),
            F.slice("pairs", F.greatest(i - step, F.lit(0)) + 1, F.lit(size + 2 * step)).alias("around"),
        ),
    )
    # the outer form, as the inner one works out its array twice to skip empty ones
    rows = around.select("doc_id", "text_key", F.explode_outer(windows).alias("w")).select("doc_id", "text_key", "w.*")
    rows = _with_samples(rows, "inside")
    # the keys come from the templates that the caller lists, a few hundred rows
    hits = rows.join(F.broadcast(keys), "key").select(
        "doc_id", "text_key", "license", "template", "word", F.size("theirs").alias("n"), F.explode(F.array_intersect("theirs", "around")).alias("pair")
    )
    notice = ["doc_id", "text_key", "license", "template"]
    found = hits.groupBy(*notice, "n", "pair").agg(F.min("word").alias("word"))
    found = found.groupBy(*notice, "n").agg(F.min("word").alias("word"), (F.count("pair") / F.col("n")).alias("containment"), F.collect_set("pair").alias("pairs"))
    fits = F.collect_list(F.struct("license", "template", "word", "containment", "pairs"))
    # at most one entry for each template
    texts = found.where(F.col("containment") >= CONTAINED).groupBy("doc_id", "text_key").agg(fits.alias("all"))

    def explained(a: Column) -> Column:
        return F.exists("all", lambda b: (b["containment"] > a["containment"]) & (F.size(F.array_except(a["pairs"], b["pairs"])) == 0))

    best = texts.select("doc_id", F.explode(F.filter("all", lambda a: ~explained(a))).alias("m"))
    return best.select("doc_id", "m.license", "m.template", "m.word", "m.containment")
