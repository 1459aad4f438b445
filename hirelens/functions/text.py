"""Whitespace and missing-value handling, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of whitespace as Python's str methods see it, written for Java regex:
# \s covers space, tab, LF, VT, FF and CR; then U+001C..U+001F, U+0085 and
# every Unicode separator (\p{Z}: no-break and ideographic spaces, U+2028,
# U+2029 and the other space separators).
WHITESPACE_RUN = r"[\s\x0b\x1c-\x1f\x85\p{Z}]+"

# Texts a CSV reader takes as missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>")

_EDGE_WHITESPACE = f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing_markers(c: Column | str) -> Column:
    """Null when the text is exactly one of ``MISSING_MARKERS``, else unchanged."""
    c = _col(c)
    return F.when(c.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Unicode set); inner text unchanged."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def clean_text(c: Column | str) -> Column:
    """Null or a missing marker gives ''; whitespace runs become one space; ends trimmed.

    Spark's ``trim`` strips only spaces, so runs are collapsed first; the
    result is then trimmed of the single spaces left at either end.
    """
    c = _col(c)
    collapsed = F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))
    return F.when(c.isNull() | c.isin(*MISSING_MARKERS), F.lit("")).otherwise(collapsed)
