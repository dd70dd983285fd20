"""Preparation of labelled points: label offsets, splits, scaling, slicing.

Points are tables with a ``label double`` and a ``features array<double>``
column next to a key.  A single whole-table scalar (the smallest label) is
applied through a scalar subquery, so the job stays one lazy plan.  Several
statistics at once (per-feature ranges, a pair of bounds) are fitted first
with one aggregate of a bounded, one-row result and then applied as
constants, as a fitted scaler does: compiling one projection with many
subquery references costs far more than the extra small job.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarrykit.functions.hashing import split_label, unit_hash
from quarrykit.functions.vectors import element, l2_normalize

YEAR_SPLITS = {"train": 0.7, "validation": 0.2, "test": 0.1}
YEAR_SPLIT_SEED = 52


def label_min(points: DataFrame) -> DataFrame:
    """One row: the smallest label (numeric order) and the number of points."""
    return points.agg(F.min("label").alias("min_label"),
                      F.count(F.lit(1)).alias("n_points"))


def label_offset(points: DataFrame) -> Column:
    """Scalar-subquery column holding the smallest label of ``points``."""
    return points.select(F.min("label")).scalar()


def label_shift(points: DataFrame, key: str = "line_id") -> DataFrame:
    """Subtract the smallest label so labels start at 0; features unchanged."""
    return points.select(key, (F.col("label") - label_offset(points)).alias("label"), "features")


def assign_split(points: DataFrame, key: str, seed: int = YEAR_SPLIT_SEED,
                 weights: dict[str, float] | None = None) -> DataFrame:
    """Add ``u`` (a repeatable number in [0, 1) from seed and key) and ``split``."""
    weights = weights or YEAR_SPLITS
    u = unit_hash(F.col(key), seed)
    return points.withColumn("u", u).withColumn("split", split_label(F.col("u"), weights))


def split_counts(split_points: DataFrame, names: list[str]) -> DataFrame:
    """Rows per split (zero for an empty one), plus ``all``, with each share.

    One pass: a conditional count per split name in a single global aggregate,
    then the one-row result is unpivoted.
    """
    counts = split_points.agg(
        *[F.count_if(F.col("split") == name).alias(name) for name in names],
        F.count(F.lit(1)).alias("all"))
    rows = [F.struct(F.lit(n).alias("split"), F.col(n).alias("n_rows"),
                     F.try_divide(F.col(n).cast("double"), F.col("all")).alias("share"))
            for n in names + ["all"]]
    return counts.select(F.inline(F.array(*rows)))


def feature_slice(points: DataFrame, k: int, key: str = "line_id") -> DataFrame:
    """Keep the first ``k`` features."""
    return points.select(key, "label", F.slice("features", 1, k).alias("features"))


def normalize_rows(points: DataFrame, width: int, key: str = "line_id") -> DataFrame:
    """Scale every row's feature vector to unit Euclidean length."""
    return points.select(key, "label", l2_normalize(F.col("features"), width).alias("features"))


def feature_ranges(points: DataFrame, width: int) -> DataFrame:
    """One row with arrays ``lo`` and ``hi``: per-feature minimum and maximum.

    ``Summarizer`` keeps both in one vector aggregate instead of 2 x width
    separate ones.
    """
    stats = points.select(array_to_vector(F.slice("features", 1, width)).alias("v")).agg(
        Summarizer.metrics("min", "max").summary(F.col("v")).alias("s"))
    return stats.select(vector_to_array(F.col("s.min")).alias("lo"),
                        vector_to_array(F.col("s.max")).alias("hi"))


def minmax_value(value: Column, lo: Column, hi: Column) -> Column:
    """(v - lo) / (hi - lo), or 0 when the range is empty."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((value - lo) / (hi - lo))


def fitted_bounds(stats: DataFrame) -> dict:
    """Collect a one-row aggregate (its size is fixed by its columns)."""
    row = stats.first()
    return row.asDict() if row is not None else {}


def minmax_scale(points: DataFrame, width: int, key: str = "line_id") -> DataFrame:
    """Rescale every feature to [0, 1] over all points."""
    ranges = fitted_bounds(feature_ranges(points, width))
    lo, hi = ranges.get("lo"), ranges.get("hi")
    if lo is None or hi is None:
        return points.select(key, "label", F.col("features"))
    scaled = [minmax_value(element(F.col("features"), j), F.lit(lo[j]), F.lit(hi[j]))
              for j in range(width)]
    return points.select(key, "label", F.array(*scaled).alias("features"))


def feature_cells(points: DataFrame, k: int = 2, key: str = "line_id") -> DataFrame:
    """Features 1..k of every point as cells on one shared min-max scale."""
    cells = points.select(key, F.posexplode(F.slice("features", 1, k)).alias("pos", "value"))
    cells = cells.select(key, (F.col("pos") + 1).cast("int").alias("feature"), "value")
    bounds = fitted_bounds(cells.agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    lo, hi = F.lit(bounds.get("lo")).cast("double"), F.lit(bounds.get("hi")).cast("double")
    return cells.withColumn("intensity", minmax_value(F.col("value"), lo, hi))


def squared_error(actual: Column, predicted: Column) -> Column:
    diff = actual - predicted
    return diff * diff
