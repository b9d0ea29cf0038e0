"""Bounded samples of labelled documents for fitting classifiers, and a score calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, seed: int) -> DataFrame:
    """At most ``rows`` labelled texts of each class: those first in a seeded random order.

    Returns ``text`` and ``label`` (0 or 1). Rows without text or label are left out.
    The order is drawn over the narrow labels, so texts are only read for the sample.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    drawn = [known.where(F.col("label") == k).orderBy(order, "doc_id").limit(rows) for k in (0, 1)]
    # At most 2 * rows ids.
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))
    return docs.select("doc_id", "text").join(chosen, "doc_id").where("length(text) > 0").select("text", "label")


def fit_logistic(features: np.ndarray, label: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> np.ndarray:
    """Weights (the constant last) of a logistic curve in which both classes count alike.

    With one class missing, or no rows, only the constant is fitted (to even odds).
    """
    x = np.column_stack([features, np.ones(len(label))])
    weights = np.zeros(x.shape[1])
    good, bad = (label == 1).sum(), (label == 0).sum()
    if not good or not bad:
        return weights
    share = np.where(label == 1, 0.5 / good, 0.5 / bad)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (label - p)) - ridge * 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * 1e-3 * np.eye(x.shape[1])
        weights = weights + np.clip(np.linalg.solve(curve, slope), -20, 20)
    return weights


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
