"""Labelled training rows of bounded number, and a small logistic model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drawn(key: Column, share: float) -> Column:
    """Whether a row is in a sample of this share, however small, by a hash of its key."""
    return F.shiftrightunsigned(F.xxhash64(key), 1) < int(share * 2**63) if share < 1 else F.lit(True)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """Documents with their ``label``, about ``most`` at most, drawn by a hash of the key.

    Rows that are held out, or have no label, are left out. Of several labels for a key the highest counts. Texts are not
    shuffled: the labels drawn are few enough to broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(key)).groupBy(key).agg(F.max(label).alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    return docs.join(F.broadcast(known.where(drawn(F.col(key), share))), key)


class Logistic:
    """Logistic regression on standardised features, with a ridge penalty."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, weight: np.ndarray | None = None):
        weight = np.ones(len(y)) if weight is None else weight
        self.mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
        self.scale = x.std(axis=0) + 1e-9 if len(x) else np.ones(x.shape[1])
        z = self._standard(x)
        self.beta = np.zeros(z.shape[1])
        self.penalty = np.full(z.shape[1], ridge)
        self.penalty[0] = 1e-3
        for _ in range(50):
            if self.step(*self.slopes(x, y, weight)) < 1e-6:
                break

    def slopes(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """First and second derivatives of the likelihood at the present model. Those of several parts of the data add up."""
        z = self._standard(x)
        p = 1 / (1 + np.exp(-np.clip(z @ self.beta, -30, 30)))
        return z.T @ (weight * (y - p)), (z * (weight * p * (1 - p) + 1e-9)[:, None]).T @ z

    def step(self, slope: np.ndarray, curve: np.ndarray) -> float:
        """Move the model by one Newton step and return how far."""
        step = np.linalg.solve(curve + np.diag(self.penalty), slope - self.penalty * self.beta)
        self.beta = self.beta + step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        return float(np.abs(step).max())

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - self.mean) / self.scale, -20, 20)])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._standard(x) @ self.beta, -30, 30)))
