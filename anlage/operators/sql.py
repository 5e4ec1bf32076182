"""Loading the SQL statements that state what some operators return.

Each statement runs over views named after the source tables. Statements
about the expression summary refer to it as ``s`` and are wrapped with the
summary's own statement.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent


@lru_cache(maxsize=None)
def summary_sql() -> str:
    """The full expression summary as one SQL statement."""
    return (_HERE / "expression_summary.sql").read_text()


def over_summary(body: str) -> str:
    """Prefix ``body`` with the summary as the relation ``s``."""
    statement = "\n".join(
        line for line in summary_sql().splitlines() if not line.lstrip().startswith("--")
    )
    return f"WITH s AS (\n{statement}\n)\n{body}"


_ALL_ROWS = """chosen_rows AS (
    SELECT * FROM all_rows
)"""


def routed_summary_sql(assay_keys: str) -> str:
    """The summary as a refresh computes it for the assays ``assay_keys``
    (a query returning ``_assay_key``): one branch per assay - gel when its
    type's gel flag is non-zero, else in-situ - numbered 1..m."""
    routed = f"""chosen_rows AS (
    SELECT x.* FROM all_rows x
    JOIN gxd_assay a ON a._assay_key = x._assay_key
    LEFT JOIN gxd_assaytype t ON t._assaytype_key = a._assaytype_key
    WHERE x._assay_key IN ({assay_keys})
      AND x.branch = CASE WHEN coalesce(t.isgelassay, 0) <> 0 THEN 1 ELSE 0 END
)"""
    statement = summary_sql()
    if _ALL_ROWS not in statement:
        raise ValueError("summary statement has no row-selection step")
    return statement.replace(_ALL_ROWS, routed)


def _strip(statement: str) -> str:
    return "\n".join(line for line in statement.splitlines() if not line.lstrip().startswith("--"))


def refreshed_summary_sql(assay_keys: str, before: str | None = None) -> str:
    """The summary after refreshing ``assay_keys``: other assays keep
    their rows and keys, refreshed rows are numbered from the highest kept
    key plus one. ``before`` states the table to refresh, by default the full
    summary."""
    return f"""
WITH f AS (
{before or _strip(summary_sql())}
),
k AS ({assay_keys}),
kept AS (SELECT * FROM f WHERE _assay_key NOT IN (SELECT _assay_key FROM k WHERE _assay_key IS NOT NULL)),
r AS (
{_strip(routed_summary_sql(f"SELECT _assay_key FROM ({assay_keys}) kk"))}
),
base AS (SELECT coalesce(max(_expression_key), 0) AS b FROM kept)
SELECT * FROM kept
UNION ALL
SELECT CAST(r._expression_key + base.b AS BIGINT) AS _expression_key, r._assay_key, r._refs_key, r._assaytype_key,
       r._genotype_key, r._marker_key, r._emapa_term_key, r._celltype_term_key, r._stage_key, r._specimen_key,
       r._gellane_key, r.resultnote, r.expressed, r.strength, r.age, r.agemin, r.agemax, r.isrecombinase,
       r.isforgxd, r.hasimage, r.creation_date, r.modification_date
FROM r, base
"""
