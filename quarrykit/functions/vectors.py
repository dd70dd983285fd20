"""Dense-vector arithmetic on ``array<double>`` columns.

Dot products are unrolled over a known width so the projection stays inside
whole-stage code generation (higher-order array functions do not).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(features: Column, j: int) -> Column:
    """Element j (0-based) of an array column."""
    return F.get(features, j)


def dot(weights: Sequence[float], features: Column) -> Column:
    """Sum of w_j * x_j over the given weights."""
    terms = [F.lit(float(w)) * element(features, j) for j, w in enumerate(weights)]
    return reduce(add, terms) if terms else F.lit(0.0)


def norm2(features: Column, width: int) -> Column:
    """Euclidean length of the first ``width`` elements."""
    squares = [element(features, j) * element(features, j) for j in range(width)]
    return F.sqrt(reduce(add, squares))


def l2_normalize(features: Column, width: int) -> Column:
    """Scale a vector to unit length; an all-zero vector stays all zeros."""
    length = norm2(features, width)
    return F.array(*[
        F.when(length > 0, element(features, j) / length).otherwise(element(features, j))
        for j in range(width)
    ])
