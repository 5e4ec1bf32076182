"""Scalar column rules of the expression summary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from anlage.rules import DEFAULT_RULES, Rules


def is_true(condition: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(condition, F.lit(False))


def usable_pane(pane_key: Column, image_key: Column, xdim: Column) -> Column:
    """A pane can illustrate the summary when pane, image and width are all
    present and non-zero. Never NULL."""
    return is_true((pane_key != 0) & (image_key != 0) & (xdim != 0))


def expressed_flag(term: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """1 unless the strength term is exactly one of the negative terms.

    A NULL term counts as expressed, as a missing value is not a negative.
    """
    return F.when(term.isin(*rules.negative_strengths), F.lit(0)).otherwise(F.lit(1))


def trimmed_note(note: Column) -> Column:
    """Trim spaces (only spaces) at both ends; a note left empty becomes NULL."""
    trimmed = F.btrim(note, F.lit(" "))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def missing_age_as(bound: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Replace a missing age bound with the stand-in value."""
    return F.coalesce(bound, F.lit(rules.missing_age))


def assay_bucket(assay_key: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The assay-key bucket floor(key / width) that numbering and storage use."""
    return F.floor(assay_key / F.lit(rules.bucket_width)).cast("long")


def is_for_gxd(assay_type: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """0 for reporter assay types, else 1 (an unknown or NULL type included)."""
    return F.when(assay_type.isin(*rules.reporter_assay_types), F.lit(0)).otherwise(F.lit(1))


def is_recombinase(
    assay_type: Column, is_specimen: Column, has_driver: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """1 for reporter types, or for a knock-in specimen whose genotype has a
    driver allele; lanes of the knock-in type never qualify."""
    return (
        F.when(assay_type.isin(*rules.reporter_assay_types), F.lit(1))
        .when(
            (assay_type == F.lit(rules.knock_in_assay_type))
            & is_true(is_specimen)
            & is_true(has_driver),
            F.lit(1),
        )
        .otherwise(F.lit(0))
    )
