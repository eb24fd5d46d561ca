"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column | str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled rows of ``docs``, with ``label`` added.

    ``learn_from`` is a condition on ``doc_id``.  Documents are taken in the
    order of a hash of their id, so the sample doesn't depend on how the
    tables are stored.  Null labels and ids are left out; of contradicting
    labels for one id the larger counts, and of rows that repeat an id the
    one with the greatest values.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).where(learn_from)
    chosen = known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    others = F.max(F.struct(*[c for c in docs.columns if c != "doc_id"])).alias("row")
    return docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(others).select("doc_id", "row.*", "label")


class Adam:
    """Gradient steps for a list of numpy parameters, in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for p, g, m, v in zip(self.parameters, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def class_weights(y: np.ndarray) -> np.ndarray:
    """Weights that sum to 1, half of it for each class that occurs."""
    ones, zeros = max(1, (y > 0).sum()), max(1, (y <= 0).sum())
    w = np.where(y > 0, 1 / ones, 1 / zeros)
    return w / max(1e-12, w.sum())
