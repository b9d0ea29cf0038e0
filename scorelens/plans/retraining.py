"""Retraining the fraud probability: score every month by its past, report, and keep the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import retrain
from scorelens.plans.cleaning import cleaned_feed
from scorelens.sources.committed import ATTEMPT, CommittedTables
from scorelens.workspace import run_folder

SCORED_SCHEMA = "feed_file string, line_no bigint, event_month date, SCORE bigint, is_fraud boolean, probability double"
_REPORT_SCHEMA = "event_month date, score_auc double, probability_auc double"


def retrain_score(spark: SparkSession, rows: DataFrame, model_root: str) -> DataFrame:
    """Give cleaned rows a fraud probability learned from the months before theirs.

    Three tables below ``model_root`` appear together once all are written: the rows with their
    probability (returned), ``report``, which compares SCORE and probability by month (see
    :func:`separation_report`), and ``model``, learned from all months (see :func:`latest_model`).
    """
    columns = [c.split()[0] for c in SCORED_SCHEMA.split(", ")]
    attempt = CommittedTables(spark, model_root).begin()
    probabilities, model = retrain.monthly_probabilities(rows, columns[:-1])
    attempt.write(probabilities.select(columns), "rows")
    attempt.write(model, "model")
    scored = attempt.read("rows", SCORED_SCHEMA)
    known = scored.where("probability is not null")
    by_score, by_probability = (retrain.monthly_auc(known, c).withColumnRenamed("auc", f"{name}_auc") for c, name in (("SCORE", "score"), ("probability", "probability")))
    attempt.write(by_score.join(by_probability, "event_month"), "report")
    attempt.commit()
    return scored


def _latest(spark: SparkSession, model_root: str, table: str, schema: str) -> DataFrame:
    tables = CommittedTables(spark, model_root)
    return tables.read(table, schema).where(F.col(ATTEMPT) == max(tables.attempts(), default="")).drop(ATTEMPT)


def separation_report(spark: SparkSession, model_root: str) -> DataFrame:
    """Per month that the last retraining could score: the share of pairs of a fraud row and another
    that SCORE and the probability put in the right order (AUC)."""
    return _latest(spark, model_root, "report", _REPORT_SCHEMA)


def latest_model(spark: SparkSession, model_root: str) -> DataFrame:
    """The model of the last retraining, for :func:`scorelens.operators.retrain.fraud_probability`."""
    return _latest(spark, model_root, "model", retrain.MODEL_SCHEMA)


def score_retrain(spark: SparkSession, folder: str, model_root: str | None = None) -> DataFrame:
    """Retrain on the cleaned feed; report and model go below ``model_root`` (a fresh folder by default)."""
    return retrain_score(spark, cleaned_feed(spark, folder), model_root or run_folder(spark, "retraining"))
