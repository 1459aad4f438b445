"""Yearly pay that a cleaned salary text states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, plain or with a comma before each group of three, then a fraction, then K for thousands.
_AMOUNT = r"\$((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?K?)"
# Groups: both ends of a range, an open range's start, its end, and a single amount.
_YEARLY = rf"(?i)^(?:Estimated )?(?:{_AMOUNT} - {_AMOUNT}|From {_AMOUNT}|Up to {_AMOUNT}|{_AMOUNT}) a year\z"


def _amount(text: Column, *groups: int) -> Column:
    """The first of the groups that matched, as a number; null if none did."""
    found = F.concat(*[F.regexp_extract(text, _YEARLY, g) for g in groups])
    plain = F.regexp_replace(F.regexp_replace(found, ",", ""), "[Kk]$", "E3")
    return F.when(found != "", plain.try_cast("double"))


def annual_min(text: Column) -> Column:
    """Least yearly pay: A of 'A - B a year', 'From A a year' and 'A a year'; null for any other text."""
    return _amount(text, 1, 3, 5)


def annual_max(text: Column) -> Column:
    """Most yearly pay: B of 'A - B a year', A of 'Up to A a year' and 'A a year'; null for any other text."""
    return _amount(text, 2, 4, 5)
