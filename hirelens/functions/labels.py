"""Role-label clean-ups for the labelling workflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import MISSING_MARKERS, strip_whitespace

# Free-form labels onto the seven canonical values; keys are trimmed and
# lower-cased.  Anything not listed becomes "other".
STANDARD_LABELS = {
    "data analyst": "data_analyst",
    "analytics": "data_analyst",
    "business intelligence": "bi_analyst",
    "bi analyst": "bi_analyst",
    "business analyst": "bi_analyst",
    "data engineer": "data_engineer",
    "analytics engineer": "data_engineer",
    "machine learning engineer": "ml_engineer",
    "ml engineer": "ml_engineer",
    "data scientist": "ml_engineer",
    "software engineer": "software_engineer",
    "backend engineer": "software_engineer",
    "full stack engineer": "software_engineer",
    "full-stack engineer": "software_engineer",
    "product manager": "pm_analytics",
    "product analytics": "pm_analytics",
    "analytics pm": "pm_analytics",
    "other": "other",
    "unknown": "other",
    "": "other",
    "nan": "other",
}

# The documented clean-up of prefilled rule labels: two renames, blank to
# "other"; every other (trimmed, lower-cased) value is kept.
CANONICAL_RENAMES = {
    "bi": "bi_analyst",
    "data_scientist": "ml_engineer",
    "": "other",
}


def _lookup(mapping: dict[str, str]) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def standardize_label(label: Column, mapping: dict[str, str] = STANDARD_LABELS,
                      default: str = "other") -> Column:
    """Trim, lower-case and look up; unmapped values give ``default``."""
    key = F.lower(strip_whitespace(F.coalesce(label, F.lit(""))))
    return F.coalesce(F.try_element_at(_lookup(mapping), key), F.lit(default))


def canonical_label(label: Column, renames: dict[str, str] = CANONICAL_RENAMES) -> Column:
    """Missing markers to '', trim, lower-case, then rename; other values kept."""
    blanked = F.when(label.isNull() | label.isin(*MISSING_MARKERS), F.lit("")).otherwise(label)
    key = F.lower(strip_whitespace(blanked))
    return F.coalesce(F.try_element_at(_lookup(renames), key), key)
