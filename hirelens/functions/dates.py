"""Posting dates from scraped date text, against a snapshot date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The scrape's snapshot: relative phrases ("3 days ago") count back from it.
DEFAULT_SNAPSHOT = dt.date(2022, 11, 20)

# Absolute date layouts accepted when the whole text is a date (English
# month names, any letter case).
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "MMM d, yyyy", "MMMM d, yyyy", "d-MMM-yyyy")

# "N days", "N+ days", "N + day": the first run of ASCII digits before "day".
DAY_COUNT = r"([0-9]+) *\+? *day"

_FIRST_DAY = dt.date(1, 1, 1)


def resolve_posted_date(cleaned: Column, snapshot: dt.date = DEFAULT_SNAPSHOT,
                        formats=DATE_FORMATS) -> Column:
    """Date for a cleaned date text (whitespace already collapsed and trimmed).

    In order: blank gives null; "today" or "just posted" gives the snapshot;
    "N day(s)" gives the snapshot minus N, null when that leaves the calendar;
    otherwise the text parsed with the first matching absolute format, or null.
    """
    t = F.lower(cleaned)
    snap = F.lit(snapshot)
    digits = F.regexp_extract(t, DAY_COUNT, 1)
    days = digits.try_cast("bigint")
    max_days = (snapshot - _FIRST_DAY).days
    relative = F.when(days.isNotNull() & (days <= F.lit(max_days)),
                      F.date_sub(snap, days.cast("int")))
    absolute = F.coalesce(*[F.try_to_date(cleaned, fmt) for fmt in formats])
    return (F.when(t == "", F.lit(None).cast("date"))
            .when(t.contains("today") | t.contains("just posted"), snap)
            .when(t.rlike(DAY_COUNT), relative)
            .otherwise(absolute))
