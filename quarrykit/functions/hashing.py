"""Repeatable pseudo-random numbers derived from a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the first 32 bits of md5('<seed>:<key>').

    It depends only on the seed and the key, so a split built on it does not
    change with partitioning, row order or re-execution after a lost task.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    top = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return top.cast("double") / F.lit(4294967296.0)


def split_label(u: Column, weights: dict[str, float]) -> Column:
    """Name of the split whose cumulative weight interval holds ``u``.

    ``weights`` is ordered; the last split takes everything above the others.
    """
    names = list(weights)
    total = float(sum(weights.values()))
    expr = None
    bound = 0.0
    for name in names[:-1]:
        bound += weights[name] / total
        cond = u < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)
