"""Reloads of the citation table."""

from __future__ import annotations

import os

from anlage.plans.citations import reload_citations
from anlage.sources.catalog import load_sources, read_table


def test_an_empty_reload_keeps_the_citations(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    src, refs = load_sources(spark, root), read_table(spark, root, "bib_refs")
    target = str(tmp_path / "citations")
    stored = reload_citations(refs, src, target).read().count()
    assert stored > 0
    assert reload_citations(refs.where("false"), src, target).read().count() == stored
