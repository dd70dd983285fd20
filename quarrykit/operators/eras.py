"""Division of a sequence of years into runs whose points are most alike."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quarrykit.functions.vectors import element


def year_sums(points: DataFrame, width: int) -> list[Row]:
    """Per distinct label, in order: number of points, sum of each feature and sum of all squares.

    One row for each release year, which is all that a division needs to know of the points.
    """
    features = [element(F.col("features"), i) for i in range(width)]
    squares = sum((x * x for x in features[1:]), features[0] * features[0])
    return (points.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x) for x in features]).alias("sums"), F.sum(squares).alias("squares"))
        .orderBy("label").collect())


def best_division(years: list[Row], n_eras: int) -> list[tuple]:
    """The division into ``n_eras`` runs of years with the least spread: era, first and last year, points, mean.

    Spread is the sum of squared distances of all points from their era's mean.  The best division of the
    first years into k runs extends a best division of fewer years into k - 1, so each is found once
    for every k.  With fewer years than eras, each year is an era.
    """
    if not years:
        return []
    n = np.cumsum([0] + [y["n"] for y in years])
    sums = np.vstack([np.zeros(len(years[0]["sums"])), np.cumsum([y["sums"] for y in years], 0)])
    squares = np.cumsum([0.0] + [y["squares"] for y in years])

    def spread(first: np.ndarray, end: int) -> np.ndarray:
        total = sums[end] - sums[first]
        return squares[end] - squares[first] - (total * total).sum(1) / (n[end] - n[first])

    n_eras = min(n_eras, len(years))
    cost, cuts = np.full(len(years) + 1, np.inf), []
    cost[0] = 0.0
    for _ in range(n_eras):
        new, cut = np.full_like(cost, np.inf), np.zeros(len(cost), int)
        for end in range(1, len(cost)):
            options = cost[:end] + spread(np.arange(end), end)
            cut[end] = options.argmin()
            new[end] = options[cut[end]]
        cost = new
        cuts.append(cut)
    out, end = [], len(years)
    for era in range(n_eras, 0, -1):
        first = int(cuts[era - 1][end])
        points = int(n[end] - n[first])
        out.append((era, years[first]["label"], years[end - 1]["label"], points, ((sums[end] - sums[first]) / points).tolist()))
        end = first
    return out[::-1]
