"""Labelling workflow: sample postings, prefill and clean labels, join and split.

Sampling and splitting order rows by a seeded SHA-256 / xxhash of their
content rather than by ``rand()``, so the same seed and data give the same
rows whatever the partitioning, and sizes are exact (``sample`` and
``randomSplit`` only approximate them).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.labels import canonical_label, standardize_label
from hirelens.functions.text import strip_whitespace
from hirelens.schemas import LABEL_COLUMNS

LABEL = "role_family_label"


class NoLabelledRowsError(ValueError):
    """No label row is left to train on."""


class NoOverlapError(ValueError):
    """Labels and postings share no posting id."""


class SingletonClassError(ValueError):
    """A class has a single row, so it cannot be on both sides of a split."""


def fetch_postings(table: DataFrame, id_col: str = "job_id", title_col: str = "title",
                   location_col: str = "location", description_col: str = "description_full",
                   limit: int | None = None) -> DataFrame:
    """Any table in the model schema: posting_id, title, location, description.

    The id is cast to text and null text becomes ''.  ``limit`` keeps that
    many rows, which ones being open.
    """
    out = table.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("posting_id"),
        F.coalesce(F.col(title_col).cast("string"), F.lit("")).alias("title"),
        F.coalesce(F.col(location_col).cast("string"), F.lit("")).alias("location"),
        F.coalesce(F.col(description_col).cast("string"), F.lit("")).alias("description"))
    return out.limit(limit) if limit is not None else out


def make_label_sample(postings: DataFrame, n: int = 250, seed: int = 42) -> DataFrame:
    """Exactly min(n, distinct postings) postings with an empty label.

    Postings are ranked by SHA-256 of "seed:posting_id" (ties by id) and the
    first ``n`` ids kept.  The ranking runs on the id column alone: distinct
    ids, then a top-k in which each partition keeps its best ``n`` before the
    merge.  Only the chosen rows' texts are then fetched.  Every posting has
    the same chance, whatever the partitioning.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("posting_id")), 256)
    chosen = (postings.select("posting_id").distinct().withColumn("_k", key)
              .orderBy("_k", "posting_id").limit(n).select("posting_id"))
    # Rows repeating an id collapse to their least (title, location, description).
    rows = (postings.join(chosen, "posting_id", "left_semi").groupBy("posting_id")
            .agg(F.min(F.struct("title", "location", "description")).alias("_r")))
    return rows.select("posting_id", "_r.title", "_r.location", "_r.description",
                       F.lit("").alias(LABEL))


def prefill_labels(labels: DataFrame, staged: DataFrame) -> DataFrame:
    """Overwrite each label with the staged role family ('' for unknown ids)."""
    roles = staged.select(F.col("job_id").alias("posting_id"), F.col("role_family").alias("_role"))
    return (labels.join(roles, "posting_id", "left")
            .withColumn(LABEL, F.coalesce(strip_whitespace(F.col("_role")), F.lit("")))
            .select(*LABEL_COLUMNS))


def standardize_labels(labels: DataFrame) -> DataFrame:
    """Free-form labels onto the seven canonical values; unmapped to other."""
    return labels.withColumn(LABEL, standardize_label(F.col(LABEL))).select(*LABEL_COLUMNS)


def canonical_labels(labels: DataFrame) -> DataFrame:
    """The documented clean-up: trim, lower-case, two renames, blank to other."""
    return labels.withColumn(LABEL, canonical_label(F.col(LABEL))).select(*LABEL_COLUMNS)


def labelled_rows(labels: DataFrame, check: bool = True) -> DataFrame:
    """Rows with a non-blank label, label trimmed; fails when none remain."""
    trimmed = strip_whitespace(F.coalesce(F.col(LABEL), F.lit("")))
    out = labels.withColumn(LABEL, trimmed).where(F.col(LABEL) != "").select(*LABEL_COLUMNS)
    if check and out.isEmpty():
        raise NoLabelledRowsError("no labelled rows remain")
    return out


def label_distribution(labels: DataFrame) -> DataFrame:
    """Rows per label, repeats counted."""
    return labels.groupBy(LABEL).agg(F.count(F.lit(1)).alias("label_rows"))


def training_set(labelled: DataFrame, postings: DataFrame, check: bool = True) -> DataFrame:
    """Label rows joined to postings on posting_id; text comes from the posting.

    With ``check`` the rows are checkpointed, so that looking for them and using them stages postings once.
    """
    out = (postings.select("posting_id", "title", "location", "description")
           .join(labelled.select("posting_id", LABEL), "posting_id")
           .select(*LABEL_COLUMNS))
    if check:
        out = out.checkpoint()
        if out.isEmpty():
            raise NoOverlapError("labels and postings share no posting id")
    return out


def split_quotas(sizes: DataFrame, test_size: float, label_col: str = LABEL) -> DataFrame:
    """Add ``quota``, the test rows of each class, to one row per class with its size ``n``.

    ceil(test_size x all rows) are shared by largest remainder: each class gets the floor of its proportional
    share, and leftover rows go one each to the largest fractional parts, ties by label ascending. A class with
    a single row is an error, unless it is the only class.
    """
    rows, classes, single = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
                                      F.min(F.when(F.col("n") < 2, F.col(label_col)))).first()
    if classes > 1 and single is not None:
        raise SingletonClassError(f"class {single!r} has a single row")
    if not rows:
        return sizes.withColumn("quota", F.lit(0).cast("bigint"))
    n_test = math.ceil(test_size * rows)
    share = f"cast(n as decimal(19,0)) * {n_test}BD"  # over all rows, in whole numbers so that ties are ties
    left = F.lit(n_test) - F.sum("_floor").over(Window.partitionBy())
    place = F.row_number().over(Window.orderBy(F.desc("_part"), label_col))
    return (sizes.withColumn("_floor", F.expr(f"{share} div {rows}")).withColumn("_part", F.expr(f"{share} % {rows}"))
            .withColumn("quota", F.col("_floor") + F.when(place <= left, 1).otherwise(0)).drop("_floor", "_part"))


def stratified_split(training: DataFrame, test_size: float = 0.2, seed: int = 42,
                     label_col: str = LABEL, buckets_log2: int = 12) -> DataFrame:
    """Every training row with ``split`` 'test' or 'train', sizes exact per class.

    Within a class, rows are ranked by a seeded hash of their content.  No
    class is sorted whole: rows are first counted per (class, hash bucket)
    (a bounded table, at most classes x 2**buckets_log2 rows); a class's
    rows in buckets below its boundary bucket are test, above it train, and
    only the boundary bucket is ranked.  Identical rows are collapsed into
    one unit with a count first, so a row repeated many times is one unit.
    """
    cols = training.columns
    units = (training.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
             .withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
             .withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - buckets_log2)))
    sizes = training.groupBy(F.col(label_col).alias("_g")).agg(F.count(F.lit(1)).alias("n"))
    # The boundary is the first bucket with which a class reaches its quota.
    upto = F.sum("n").over(Window.partitionBy("_g").orderBy("_b"))
    buckets = (units.groupBy(F.col(label_col).alias("_g"), "_b").agg(F.sum("_copies").alias("n"))
               .withColumn("_upto", upto).withColumn("_rest", F.col("n") - F.col("_upto")))
    limits = (buckets.join(split_quotas(sizes, test_size, "_g").select("_g", "quota"), "_g").where("_upto >= quota")
              .groupBy("_g").agg(F.min("_b").alias("_bound"), F.max(F.col("quota") + F.col("_rest")).alias("_rest")))
    placed = units.withColumn("_g", F.col(label_col)).join(limits, "_g")
    inside = placed.where(F.col("_b") == F.col("_bound"))
    w = (Window.partitionBy("_g").orderBy("_h", *cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = inside.withColumn("_before", F.sum("_copies").over(w) - F.col("_copies"))
    inside_test = F.least(F.col("_copies"),
                          F.greatest(F.lit(0), F.col("_rest") - F.col("_before")))
    edge = ranked.withColumn("_test", inside_test)
    outside = (placed.where(F.col("_b") != F.col("_bound"))
               .withColumn("_test", F.when(F.col("_b") < F.col("_bound"), F.col("_copies"))
                           .otherwise(F.lit(0))))
    both = outside.select(*cols, "_copies", "_test").unionByName(
        edge.select(*cols, "_copies", "_test"))
    parts = F.array(F.struct(F.lit("test").alias("split"), F.col("_test").alias("k")),
                    F.struct(F.lit("train").alias("split"), (F.col("_copies") - F.col("_test")).alias("k")))
    return (both.select(*cols, F.explode(parts).alias("_p"))
            .select(*cols, F.col("_p.split").alias("split"),
                    F.explode(F.array_repeat(F.lit(1), F.col("_p.k").cast("int"))).alias("_one"))
            .drop("_one"))


def training_summary(training: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Labelled row count, sorted class list and whole-number split percentages."""
    return training.agg(
        F.count(F.lit(1)).alias("labelled_rows"),
        F.array_join(F.array_sort(F.collect_set(LABEL)), ", ").alias("classes")).select(
        "labelled_rows", "classes",
        F.lit(math.floor((1 - test_size) * 100)).cast("int").alias("train_pct"),
        F.lit(math.floor(test_size * 100)).cast("int").alias("test_pct"))
