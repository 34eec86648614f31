"""Bounded samples of labelled documents and calibrated scores from them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """Whole texts with their label (columns doc_id, text, label), about ``rows_per_class`` for each class.

    The rows are chosen by a hash of doc_id. Null labels and null texts are left
    out; a document labelled more than once has its largest label. The chosen
    labels are few by construction, so they are sent to every task.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = F.lit(0.0)
    for row in known.groupBy("label").count().collect():
        share = F.when(F.col("label") == row["label"], min(1.0, rows_per_class / row["count"])).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(place < share)
    return documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")


class Logistic:
    """Probability of label 1 from a few features, fitted by penalised maximum likelihood."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2):
        """``features``: one row per example. Without examples of both labels the share of label 1 is returned."""
        rows = np.asarray(features, float)
        self.centre = rows.mean(0) if len(rows) else np.zeros(rows.shape[1])
        self.scale = np.maximum(rows.std(0), 1e-9) if len(rows) else np.ones(rows.shape[1])
        x = self._design(rows)
        self.weights = np.zeros(x.shape[1])
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.weights[0] = np.log(share / (1 - share))
        if len(set(labels.tolist())) < 2:
            return
        hold = np.diag([1e-9, *[penalty * len(labels) / 10] * (x.shape[1] - 1)])
        for _ in range(50):
            p = self._squash(x @ self.weights)
            gradient = x.T @ (labels - p) - hold @ self.weights
            change = np.linalg.solve((x.T * (p * (1 - p))) @ x + hold + 1e-9 * np.eye(x.shape[1]), gradient)
            self.weights = self.weights + np.clip(change, -2, 2)
            if np.abs(change).max() < 1e-8:
                break

    @staticmethod
    def _squash(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def _design(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(rows)), (rows - self.centre) / self.scale])

    def __call__(self, features: np.ndarray) -> np.ndarray:
        features = np.asarray(features, float)
        return self._squash(self._design(features.reshape(-1, len(self.centre))) @ self.weights)
