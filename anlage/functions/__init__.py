"""Column expressions shared by the operators (all JVM built-ins)."""

from anlage.functions.columns import (
    assay_bucket,
    expressed_flag,
    is_for_gxd,
    is_recombinase,
    is_true,
    missing_age_as,
    trimmed_note,
    usable_pane,
)

__all__ = [
    "assay_bucket",
    "expressed_flag",
    "is_for_gxd",
    "is_recombinase",
    "is_true",
    "missing_age_as",
    "trimmed_note",
    "usable_pane",
]
