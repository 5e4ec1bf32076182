"""Rows that stay in the partition of their assay's bucket when they are picked, counted and compared.

All rows are made up for the tests.
"""

import re
from anlage.operators.summary import summary_without_keys
from tests.golden import golden_sources


def test_notes_are_not_shuffled_to_look_up_a_specimen(spark):
    plan = summary_without_keys(golden_sources(spark))._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"Exchange hashpartitioning\(_specimen_key[^\n]*\n([^\n]*)", plan)
    assert moved and not any("resultnote#" in columns for columns in moved)
