"""Labelling jobs: sample, prefill, clean, export and join labels for training."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.labels import STANDARD_LABELS
from hirelens.operators import labels as lab
from hirelens.plans import inputs
from hirelens.plans.sql_common import STAGED_POSTINGS_CTE, clean_sql, strip_sql
from hirelens.schemas import LABELS
from hirelens.session import run_dir
from hirelens.sources.csv import read_csv_table, write_csv

log = logging.getLogger(__name__)


# Staged columns the labelling and model schema reads.
POSTING_COLUMNS = ("title", "location", "description_full")


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.fetch_postings(inputs.staged(spark, data_dir, columns=POSTING_COLUMNS))


def export_label_file(df: DataFrame, path: str) -> DataFrame:
    """Write a label set as one headed CSV file and return it as read back."""
    write_csv(df.select(*LABELS.fieldNames()), path, single_file=True)
    return read_csv_table(df.sparkSession, path, LABELS)


def report_distribution(labels: DataFrame, what: str) -> DataFrame:
    """Log the label distribution of a label set and return it."""
    dist = lab.label_distribution(labels)
    for row in dist.orderBy("label_rows", ascending=False).collect():
        log.info("%s: %s %s", what, row[lab.LABEL], row["label_rows"])
    return dist


def fetch_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged postings in the labelling and model schema."""
    return _postings(spark, data_dir)


def make_label_sample(spark: SparkSession, data_dir: str, n: int = 250, seed: int = 42,
                      out_dir: str | None = None) -> DataFrame:
    """The labelling sample, written as a CSV file and read back."""
    sample = lab.make_label_sample(_postings(spark, data_dir), n, seed)
    return export_label_file(sample, out_dir or run_dir(spark, "label_sample"))


def prefill_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The label file with each label replaced by the rule-based role family."""
    filled = lab.prefill_labels(inputs.labels(spark, data_dir),
                                inputs.staged(spark, data_dir, columns=("role_family",)))
    return export_label_file(filled, out_dir or run_dir(spark, "prefilled_labels"))


def standardize_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The label file mapped onto the seven canonical values."""
    out = export_label_file(lab.standardize_labels(inputs.labels(spark, data_dir)),
                            out_dir or run_dir(spark, "standard_labels"))
    report_distribution(out, "standardised labels")
    return out


def canonical_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The label file after the documented clean-up."""
    out = export_label_file(lab.canonical_labels(inputs.labels(spark, data_dir)),
                            out_dir or run_dir(spark, "canonical_labels"))
    report_distribution(out, "canonical labels")
    return out


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label rows with a non-blank label."""
    return lab.labelled_rows(inputs.labels(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per canonical label."""
    return lab.label_distribution(lab.canonical_labels(inputs.labels(spark, data_dir)))


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical, non-blank labels joined to the staged postings."""
    labelled = lab.labelled_rows(lab.canonical_labels(inputs.labels(spark, data_dir)))
    ids = labelled.select(F.col("posting_id").alias("job_id")).distinct()
    postings = lab.fetch_postings(inputs.staged(spark, data_dir, columns=POSTING_COLUMNS, only=ids))
    return lab.training_set(labelled, postings)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's labelled examples."""
    return training_examples(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Each training row with its split."""
    return (lab.stratified_split(training_examples(spark, data_dir), test_size, seed)
            .select("posting_id", lab.LABEL, "split"))


def training_summary(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Labelled row count, class list and split percentages."""
    return lab.training_summary(training_examples(spark, data_dir), test_size)


def export_labels_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Canonical labels written as CSV and read back unchanged."""
    return export_label_file(lab.canonical_labels(inputs.labels(spark, data_dir)),
                             out_dir or run_dir(spark, "label_export"))


def prepare_label_set(spark: SparkSession, data_dir: str, n: int = 250, seed: int = 42,
                      out_dir: str | None = None) -> DataFrame:
    """Sample, prefill from the title rules, canonicalise; each step written as CSV."""
    root = out_dir or run_dir(spark, "label_set")
    staged = inputs.staged(spark, data_dir, columns=POSTING_COLUMNS + ("role_family",))
    sample = export_label_file(lab.make_label_sample(lab.fetch_postings(staged), n, seed),
                               f"{root}/sample")
    filled = export_label_file(lab.prefill_labels(sample, staged), f"{root}/prefilled")
    final = export_label_file(lab.canonical_labels(filled), f"{root}/final")
    report_distribution(final, "label set")
    return final


# --------------------------------------------------------------- checking SQL

_LABEL_COLS = "posting_id, title, location, description"

_CANONICAL = (f"CASE WHEN lower({strip_sql('l0')}) = 'bi' THEN 'bi_analyst' "
              f"WHEN lower({strip_sql('l0')}) = 'data_scientist' THEN 'ml_engineer' "
              f"WHEN lower({strip_sql('l0')}) = '' THEN 'other' ELSE lower({strip_sql('l0')}) END")

CANONICAL_LABELS_SQL = f"""SELECT {_LABEL_COLS}, {_CANONICAL} AS role_family_label
FROM (SELECT *, CASE WHEN {clean_sql('role_family_label')} = '' THEN '' ELSE role_family_label END AS l0
      FROM role_labels)"""

LABEL_DISTRIBUTION_SQL = f"""SELECT role_family_label, count(*) AS label_rows
FROM ({CANONICAL_LABELS_SQL}) GROUP BY role_family_label"""

LABELLED_ROWS_SQL = f"""SELECT {_LABEL_COLS}, {strip_sql("coalesce(role_family_label, '')")} AS role_family_label
FROM role_labels WHERE {strip_sql("coalesce(role_family_label, '')")} <> ''"""

FETCH_POSTINGS_SQL = f"""WITH {STAGED_POSTINGS_CTE}
SELECT job_id AS posting_id, title, location, description_full AS description FROM staged"""

# Canonical non-blank labels joined to staged postings; needs the staged CTE.
TRAINING_ROWS_CTE = f"""canon AS ({CANONICAL_LABELS_SQL}),
training AS (
  SELECT s.job_id AS posting_id, s.title, s.location, s.description_full AS description,
         {strip_sql('c.role_family_label')} AS role_family_label
  FROM canon c JOIN staged s ON s.job_id = c.posting_id
  WHERE {strip_sql('c.role_family_label')} <> '')"""

TRAINING_SET_SQL = f"""WITH {STAGED_POSTINGS_CTE}, {TRAINING_ROWS_CTE}
SELECT * FROM training"""

TRAINING_SUMMARY_SQL = f"""SELECT count(*) AS labelled_rows,
       array_to_string(list_sort(list_distinct(list(role_family_label))), ', ') AS classes,
       80 AS train_pct, 20 AS test_pct
FROM ({TRAINING_SET_SQL})"""

PREFILL_LABELS_SQL = f"""WITH {STAGED_POSTINGS_CTE}
SELECT l.posting_id, l.title, l.location, l.description,
       coalesce({strip_sql('s.role_family')}, '') AS role_family_label
FROM role_labels l LEFT JOIN staged s ON s.job_id = l.posting_id"""

_STANDARD_PAIRS = ", ".join(f"('{k}', '{v}')" for k, v in STANDARD_LABELS.items())

STANDARDIZE_LABELS_SQL = f"""SELECT l.posting_id, l.title, l.location, l.description,
       coalesce(m.v, 'other') AS role_family_label
FROM role_labels l LEFT JOIN (VALUES {_STANDARD_PAIRS}) m(k, v)
  ON m.k = lower({strip_sql("coalesce(l.role_family_label, '')")})"""

EXPORT_LABELS_CSV_SQL = CANONICAL_LABELS_SQL
