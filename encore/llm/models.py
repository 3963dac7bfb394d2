"""Small models fitted on bounded samples of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: int) -> DataFrame:
    """``docs`` with their ``label``, at most ``each`` documents for either label.

    Those with the least hash of their id are taken, so that reruns agree. Only
    the sample's ids are broadcast: at most twice ``each``.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    part = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each) for value in (0, 1)]
    return docs.join(F.broadcast(part[0].union(part[1])), "doc_id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-3))
    for _ in range(rounds):
        p = sigmoid(x @ weights)
        gradient = x.T @ (labels - p) - penalty @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
    return weights
