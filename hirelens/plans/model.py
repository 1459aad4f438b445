"""Role-classifier jobs: features, training, evaluation, scoring and reports.

Training data: canonical labels joined to staged postings and split exactly
by class.  The vocabulary, IDF and class weights are fitted on the train
split only; the test split is scored for the report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import classifier as clf
from hirelens.operators import evaluation as ev
from hirelens.operators import features as feat
from hirelens.operators import labels as lab
from hirelens.operators import predictions as pred
from hirelens.operators.skills import extract_skills
from hirelens.plans import inputs
from hirelens.plans.labelling import POSTING_COLUMNS, training_examples
from hirelens.session import run_dir
from hirelens.sources.csv import write_csv
from hirelens.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

PREDICTIONS_TABLE = "pred_role_family"


def _model_docs(postings: DataFrame) -> DataFrame:
    return feat.model_text(postings)


def model_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier input text of every staged posting."""
    return _model_docs(lab.fetch_postings(inputs.staged(spark, data_dir, columns=POSTING_COLUMNS)))


def _training_docs(spark: SparkSession, data_dir: str):
    training = training_examples(spark, data_dir)
    docs = _model_docs(training)
    weights = training.groupBy("posting_id").agg(F.count(F.lit(1)).alias("docs"))
    return training, docs, weights


def text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of each training document."""
    _, docs, _ = _training_docs(spark, data_dir)
    return feat.text_terms(docs)


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in at least two and at most 95% of the training documents."""
    _, docs, weights = _training_docs(spark, data_dir)
    return feat.vocabulary(feat.text_terms(docs), weights)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of each training document."""
    _, docs, weights = _training_docs(spark, data_dir)
    terms = feat.text_terms(docs)
    vocab = feat.vocabulary(terms, weights)
    n = weights.agg(F.sum("docs")).scalar()
    return feat.tfidf_weights(terms, vocab, n)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights over the training examples."""
    return feat.class_weights(training_examples(spark, data_dir))


class TrainedClassifier:
    """A fitted classifier with its evaluation on the held-out split."""

    def __init__(self, model, scored_test: DataFrame, classes: list[str], split: DataFrame):
        self.model = model
        self.scored_test = scored_test
        self.classes = classes
        self.split = split

    def report(self) -> DataFrame:
        return ev.classification_report(self.scored_test)

    def confusion(self) -> DataFrame:
        return ev.confusion_matrix(self.scored_test, self.classes)

    def errors(self) -> DataFrame:
        return ev.error_set(self.scored_test)


def train(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42,
          **fit_args) -> TrainedClassifier:
    """Train on the canonical labelled examples."""
    return train_on(training_examples(spark, data_dir), test_size, seed, **fit_args)


def train_on(training: DataFrame, test_size: float = 0.2, seed: int = 42, **fit_args) -> TrainedClassifier:
    """Split the labelled examples, fit on train, score test."""
    training = training.checkpoint()
    split = lab.stratified_split(training, test_size, seed).checkpoint(eager=True)
    train_rows = split.where(F.col("split") == "train")
    test_rows = split.where(F.col("split") == "test")
    weights = feat.class_weights(train_rows)
    model = clf.fit_role_classifier(feat.model_text(train_rows, keep=(lab.LABEL,)), weights,
                                    **fit_args)
    scored = clf.score(model, _model_docs(test_rows.dropDuplicates(["posting_id"])))
    scored_test = (test_rows.join(scored, "posting_id")
                   .select("posting_id", "title", "location", "description",
                           F.col(lab.LABEL).alias(ev.TRUE),
                           F.col("pred_role_family").alias(ev.PRED), "pred_confidence"))
    classes = sorted(r[0] for r in training.select(lab.LABEL).distinct().collect())
    return TrainedClassifier(model, scored_test, classes, split)


def save_training_outputs(trained: TrainedClassifier, out_dir: str) -> dict[str, str]:
    """Save model, confusion matrix, error set and training summary under ``out_dir``."""
    paths = {"model": clf.save_model(trained.model, f"{out_dir}/model")}
    replace_table(trained.confusion(), out_dir, "confusion_matrix")
    paths["errors"] = write_csv(trained.errors(), f"{out_dir}/errors")
    summary = lab.training_summary(trained.split.drop("split"))
    replace_table(summary, out_dir, "training_summary")
    replace_table(trained.report(), out_dir, "classification_report")
    return paths


def train_role_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, evaluate and save; returns the classification report of the test split."""
    root = out_dir or run_dir(spark, "role_classifier")
    trained = train(spark, data_dir)
    save_training_outputs(trained, root)
    return read_table(spark, root, "classification_report")


def predict_role_family(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every staged posting with the saved model; store and return the predictions."""
    root = out_dir or run_dir(spark, "predictions")
    trained = train(spark, data_dir)
    path = clf.save_model(trained.model, f"{root}/model")
    model = clf.load_model(path)
    scored = clf.score(model, model_text(spark, data_dir))
    replace_table(scored, root, PREDICTIONS_TABLE)
    stored = read_table(spark, root, PREDICTIONS_TABLE)
    log.info("%s: %d predictions", PREDICTIONS_TABLE, stored.count())
    return stored


def model_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of the fitted and the reloaded model, side by side."""
    root = out_dir or run_dir(spark, "model_roundtrip")
    trained = train(spark, data_dir)
    docs = model_text(spark, data_dir)
    before = clf.score(trained.model, docs)
    replace_table(before, root, "before")
    path = clf.save_model(trained.model, f"{root}/model")
    after = clf.score(clf.load_model(path), read_table(spark, root, "before").select("posting_id")
                      .join(docs, "posting_id"))
    b = read_table(spark, root, "before").select(
        "posting_id", F.col("pred_role_family").alias("pred_before"),
        F.col("pred_confidence").alias("conf_before"))
    a = after.select("posting_id", F.col("pred_role_family").alias("pred_after"),
                     F.col("pred_confidence").alias("conf_after"))
    same = (F.col("pred_before").eqNullSafe(F.col("pred_after"))
            & F.col("conf_before").eqNullSafe(F.col("conf_after")))
    return b.join(a, "posting_id").select("posting_id", "pred_before", "pred_after",
                                          same.alias("same"))


def role_classifier_workflow(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Train, evaluate, save, reload, score all postings, store predictions.

    Returns the distribution of the stored predictions.
    """
    root = out_dir or run_dir(spark, "role_workflow")
    trained = train(spark, data_dir)
    paths = save_training_outputs(trained, root)
    model = clf.load_model(paths["model"])
    replace_table(clf.score(model, model_text(spark, data_dir)), root, PREDICTIONS_TABLE)
    stored = read_table(spark, root, PREDICTIONS_TABLE)
    return pred.prediction_distribution(stored)


def predicted_role_reports(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Role mix by location and skill demand by predicted role, over real predictions.

    One table with a ``report`` column naming the report; ``group_a`` and
    ``group_b`` are (location, role) or (role, skill) and ``count`` the count.
    """
    root = out_dir or run_dir(spark, "predicted_reports")
    predict_role_family(spark, data_dir, root)
    stored = read_table(spark, root, PREDICTIONS_TABLE)
    staged = inputs.staged(spark, data_dir, columns=("location",) + inputs.SKILL_TEXT)
    mix = pred.role_mix_by_location(staged, stored).select(
        F.lit("role_mix_by_location").alias("report"), F.col("location").alias("group_a"),
        F.col("pred_role_family").alias("group_b"), F.col("postings").alias("count"))
    demand = pred.skill_demand_by_predicted_role(
        stored, extract_skills(staged, inputs.phrases(spark, data_dir))).select(
        F.lit("skill_demand_by_predicted_role").alias("report"),
        F.col("pred_role_family").alias("group_a"), F.col("skill").alias("group_b"),
        F.col("mentions").alias("count"))
    return mix.unionByName(demand)
