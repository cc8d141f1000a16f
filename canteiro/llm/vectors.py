"""Vectors of real numbers as exact whole numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Larger components count as this, so that products of whole vectors fit 64 bits.
LARGEST = 2**27


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def whole(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of each component."""
    inside = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    return F.transform(vector, lambda x: F.floor(inside(x)).cast("int"))


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Between the rows of ``x`` and those of ``y``, one by one: exact 64-bit numbers."""
    return ((x.astype(np.int64) - y) ** 2).sum(axis=1)
