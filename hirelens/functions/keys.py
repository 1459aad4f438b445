"""The posting key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_KEY_LENGTH = 16


def job_id(title: Column, company: Column, location: Column, date_text: Column,
           link: Column, length: int = DEFAULT_KEY_LENGTH) -> Column:
    """First ``length`` lower-case hex digits of SHA-256 over the five fields.

    The inputs must already be cleaned (never null): the fields are joined by
    '|' without escaping, and ``concat_ws`` would silently skip a null.  Sixteen
    digits are 64 bits; raise ``length`` for billions of postings.
    """
    key = F.concat_ws("|", title, company, location, date_text, link)
    return F.substring(F.sha2(key, 256), 1, length)
