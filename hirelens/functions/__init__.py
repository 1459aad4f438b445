"""Column expressions: cleaning, keys, dates, role rules and label maps."""

from hirelens.functions.dates import DATE_FORMATS, DEFAULT_SNAPSHOT, resolve_posted_date
from hirelens.functions.keys import job_id
from hirelens.functions.labels import canonical_label, standardize_label
from hirelens.functions.roles import ROLE_RULES, role_family
from hirelens.functions.text import (
    MISSING_MARKERS,
    WHITESPACE_RUN,
    clean_text,
    null_missing_markers,
    strip_whitespace,
)

__all__ = [
    "DATE_FORMATS", "DEFAULT_SNAPSHOT", "MISSING_MARKERS", "ROLE_RULES", "WHITESPACE_RUN",
    "canonical_label", "clean_text", "job_id", "null_missing_markers", "resolve_posted_date",
    "role_family", "standardize_label", "strip_whitespace",
]
