"""Prepare a document corpus for language-model training, from language to packed sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that remain, the last one the
packed sequences. ``run`` applies all stages to the ``documents`` table under ``data_dir`` and keeps
what each stage returns as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm.decontamination import benchmark_leaks
from hirelens.llm.languages import identify, learn_languages
from hirelens.llm.near_duplicates import near_duplicate_groups
from hirelens.llm.packing import TOKENIZER_FILE, pack_documents
from hirelens.llm.storage import stored
from hirelens.llm.toxicity import learn_toxicity, score_toxicity
from hirelens.sources.tables import read_table

# Toxicity from which a document is left out; below it, clean documents would go too.
TOXIC_FROM = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without letters and those unlike every language the labels teach."""
    return identify(docs, learn_languages(docs)).where("lang_fits").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model, learned from the ``labels`` table, finds toxic."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    model = learn_toxicity(docs, labels)
    return score_toxicity(docs, model).where(f"toxicity < {TOXIC_FROM}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates."""
    extra = near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain an item of the ``benchmark`` table."""
    leaks = benchmark_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the remaining documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole document table; returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
