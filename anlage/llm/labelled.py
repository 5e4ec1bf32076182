"""Labelled rows: the held-out fold, bounded training samples, and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that is kept out of training: those
    whose CRC-32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``y`` of at most ``most`` training documents of each class.

    Rows are taken in the order of a hash of their id. Rows with a null id or a
    label other than 0 and 1 are left out, and so is the held-out fold.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("int").alias("y"))
    known = known.where("doc_id is not null").distinct()
    picked = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")


def known_share(labels: DataFrame, label: str) -> float | None:
    """Share of label 1 among the labelled rows outside the held-out fold; None without any."""
    return labels.where(F.col(label).isin(0, 1) & ~held_out()).agg(F.avg(label)).first()[0]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibrate(values: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset that turn a value into the chance of label 1, by Newton
    steps on the ridge-penalised logistic loss. One class alone gives slope 0."""
    if len(y) == 0 or y.min() == y.max():
        rate = float((y.sum() + 0.5) / (len(y) + 1))
        return 0.0, float(np.log(rate / (1 - rate)))
    x, w = np.stack([values, np.ones(len(values))], 1), np.zeros(2)
    for _ in range(50):
        p = logistic(x @ w)
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag([ridge, 1e-6])
        w = w - np.clip(np.linalg.solve(bend, x.T @ (p - y) / len(y) + np.array([ridge, 1e-6]) * w), -5, 5)
    return float(w[0]), float(w[1])
