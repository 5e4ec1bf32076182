"""Domain constants of the expression summary, gathered in one place."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Constants that decide the summary's flags, filters and numbering.

    The defaults are the curation database's conventions; override them only
    to model a database that uses other vocabulary keys.
    """

    # Strength terms that mean "not expressed" (exact, case-sensitive text).
    negative_strengths: tuple[str, ...] = ("Absent", "Not Applicable")
    # Gel control term that marks a real sample lane (exact text).
    sample_lane_control: str = "No"
    # Assay types that are reporter assays: never "for GXD", always recombinase.
    reporter_assay_types: tuple[int, ...] = (10, 11)
    # Knock-in reporter type: recombinase only when the genotype has a driver.
    knock_in_assay_type: int = 9
    # Relationship category that marks an allele as a driver.
    driver_category: int = 1006
    # Stand-in value for a missing age bound.
    missing_age: float = -1.0
    # Width of an assay-key bucket: the unit of numbering and of storage.
    bucket_width: int = 1000


DEFAULT_RULES = Rules()
