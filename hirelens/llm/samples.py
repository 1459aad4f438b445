"""Bounded samples of labelled rows for fitting classifiers, and the hold-out rule of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 20


def held_out(folds: int, fold: int) -> Column:
    """Whether crc32 of the document id as text leaves the remainder ``fold``; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def sample_by(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``label`` at most, chosen by a hash of doc_id."""
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(_STEPS, _STEPS * most // n))]) \
        if sizes else F.lit(None).cast("map<string,int>")
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < F.element_at(share, F.col(label)))
