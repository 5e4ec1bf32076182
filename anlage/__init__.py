"""anlage: a Spark engine for denormalized gene-expression summaries.

The library joins normalized assay tables (in-situ results and gel bands) to
their samples, anatomy, vocabulary and images, collapses them to one row per
sample, structure, stage and cell type, derives expression and
classification flags, numbers the rows with gap-free keys, and keeps the
summary current through refreshes, streams, exports and audits.

Every transformation is a pure ``DataFrame -> DataFrame`` function; reading
and writing stay at the edges (``sources``, ``sinks``, ``plans``,
``streaming``).
"""

from anlage.rules import Rules

__all__ = ["Rules"]
