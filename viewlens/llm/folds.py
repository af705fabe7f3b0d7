"""Held-out rows, bounded samples and a small classifier for the learned corpus jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str) -> Column:
    """True for about a fifth of the ids, which no model learns from. A null id is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == 0, F.lit(True))


def sample(rows: DataFrame, id_col: str, class_col: str, per_class: int | dict) -> DataFrame:
    """About ``per_class`` rows of each class (a dict has its own number for each), the
    same ones on every run; all rows of a smaller class."""
    counts = {r[0]: r[1] for r in rows.groupBy(class_col).count().collect()}
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)
    share = F.lit(0.0)
    for value, count in counts.items():
        most = per_class.get(value, 0) if isinstance(per_class, dict) else per_class
        share = F.when(F.col(class_col) == F.lit(value), F.lit(most / count)).otherwise(share)
    return rows.where(draw < share)


def logistic(rows: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights by Newton's method with a small penalty."""
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (p - label) + 0.1 * weights
        step = np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + 0.1 * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
