"""No-intercept least squares by full-batch gradient descent.

The update is ``w <- w - g / (n * sqrt(i + 1))`` with
``g = sum over the training rows of (w.x - y) * x`` (no factor of 2), starting
from zero weights, for a fixed number of iterations and no early stop.

Because ``g = A w - b`` with ``A = sum x x^T`` and ``b = sum y x``, and the
training error is ``sum (y - w.x)^2 = yy - 2 w.b + w^T A w``, one distributed
aggregate over the training rows yields everything every iteration needs.
``fit_linear`` therefore scans the data once and runs the iterations on a
``d x d`` matrix (``method='gram'``, the default); ``method='passes'`` instead
aggregates the gradient over the table at every iteration, which is the choice
for very wide vectors where ``d x d`` sums would be too many.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarrykit.functions.vectors import dot, element


@dataclass
class LinearFit:
    """Fitted weights and the training RMSE recorded before each update."""

    weights: list[float]
    history: list[float]
    n_train: int

    def weights_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(j + 1, float(w)) for j, w in enumerate(self.weights)]
        return spark.createDataFrame(rows, "feature int, weight double")

    def curve_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, float(r), math.log(r) if r > 0 else None)
                for i, r in enumerate(self.history)]
        schema = T.StructType([T.StructField("iteration", T.IntegerType()),
                               T.StructField("rmse", T.DoubleType()),
                               T.StructField("log_rmse", T.DoubleType())])
        return spark.createDataFrame(rows, schema)


def gradient_terms(points: DataFrame, weights: list[float]) -> DataFrame:
    """One row per feature j: sum of (w.x - y) * x_j over ``points``."""
    x = F.col("features")
    residual = dot(weights, x) - F.col("label")
    one = points.agg(*[F.sum(residual * element(x, j)).alias(f"g{j}")
                       for j in range(len(weights))])
    rows = [F.struct(F.lit(j + 1).alias("feature"), F.col(f"g{j}").alias("gradient"))
            for j in range(len(weights))]
    return one.select(F.inline(F.array(*rows)))


def predict(points: DataFrame, weights: list[float], key: str = "line_id") -> DataFrame:
    """Score every row with w.x (no intercept)."""
    return points.select(key, "label", dot(weights, F.col("features")).alias("prediction"))


def _check_ragged(n_bad: int, width: int) -> None:
    if n_bad:
        raise ValueError(f"every feature vector must have {width} elements; {n_bad} do not")


@dataclass
class Moments:
    """Sufficient statistics of least squares over one group of rows."""

    n: int
    sum_label: float
    sum_label2: float
    sum_x: np.ndarray
    sum_label_x: np.ndarray
    gram: np.ndarray

    def shifted(self, offset: float) -> tuple[float, np.ndarray, np.ndarray]:
        """(yy, b, A) for y = label - offset."""
        yy = self.sum_label2 - 2 * offset * self.sum_label + self.n * offset * offset
        return yy, self.sum_label_x - offset * self.sum_x, self.gram

    def sse(self, offset: float, w: np.ndarray) -> float:
        """Sum of squared errors of weights w against y = label - offset."""
        yy, b, a = self.shifted(offset)
        return max(yy - 2.0 * float(w @ b) + float(w @ a @ w), 0.0)

    def leading(self, k: int) -> "Moments":
        """Moments of the first k features only (a sub-block of the sums)."""
        return Moments(self.n, self.sum_label, self.sum_label2, self.sum_x[:k],
                       self.sum_label_x[:k], self.gram[:k, :k])


def moments_by(df: DataFrame, width: int, group: str) -> tuple[float | None, dict, int]:
    """Per value of ``group``: n, sums of y, y^2, x, y x and x x^T, in one pass.

    Returns (smallest label, moments per group, rows with a wrong width).
    Each row contributes one vector [1, y, y^2, x, y x, upper triangle of
    x x^T] and ``Summarizer`` adds these vectors in a dense JVM loop, far
    cheaper than a hundred separate sum expressions.  Grouping leaves at most
    a few partial rows per task to shuffle.
    """
    x = F.col("features")
    y = F.col("label")
    xs = [F.coalesce(element(x, j), F.lit(0.0)) for j in range(width)]
    terms = ([F.lit(1.0), y, y * y] + xs + [y * v for v in xs]
             + [xs[i] * xs[j] for i in range(width) for j in range(i, width)])
    rows = (df.select(group, "label", F.size(x).alias("_n"),
                      array_to_vector(F.array(*terms)).alias("_v"))
            .groupBy(group).agg(Summarizer.sum(F.col("_v")).alias("s"),
                                F.min("label").alias("lo"),
                                F.count_if(F.col("_n") != width).alias("bad"))
            .collect())
    stats = {}
    for r in rows:
        v = r["s"].toArray()
        a = np.zeros((width, width))
        pos = 3 + 2 * width
        for i in range(width):
            for j in range(i, width):
                a[i, j] = a[j, i] = v[pos]
                pos += 1
        stats[r[group]] = Moments(int(round(v[0])), float(v[1]), float(v[2]),
                                  np.array(v[3:3 + width]), np.array(v[3 + width:3 + 2 * width]), a)
    offset = min((r["lo"] for r in rows if r["lo"] is not None), default=None)
    return offset, stats, sum(int(r["bad"]) for r in rows)


def with_products(x: np.ndarray) -> np.ndarray:
    """Append the products of every two columns, a column with itself included."""
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([x, x[:, i] * x[:, j]])


def product_moments(points: DataFrame, group: str) -> dict[str, Moments]:
    """Moments per value of ``group`` (a string) of the features and all their products.

    With 12 features that makes 90 inputs and thousands of sums.  Tasks add them up as matrix
    products, batch by batch, and hand on one matrix per group.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            y = batch.column(1).to_numpy(zero_copy_only=False)
            x = with_products(batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1))
            rows = np.hstack([np.ones((len(y), 1)), y[:, None], x])
            for name in set(groups):
                part = rows[groups == name]
                sums[name] = sums.get(name, 0.0) + part.T @ part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([m.ravel() for m in sums.values()], pa.list_(pa.float64()))],
            ["name", "sums"])

    found = (points.select(group, "label", "features").mapInArrow(add_up, "name string, sums array<double>")
             .groupBy("name").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect())
    moments = {}
    for name, sums in found:
        m = sums.toArray()
        m = m.reshape(math.isqrt(len(m)), -1)
        moments[name] = Moments(round(m[0, 0]), m[0, 1], m[1, 1], m[0, 2:], m[1, 2:], m[2:, 2:])
    return moments


def ridge(moments: Moments, penalty: float) -> np.ndarray:
    """Weights that minimize the mean squared error plus ``penalty`` times their sum of squares."""
    return np.linalg.solve(moments.gram / moments.n + penalty * np.eye(len(moments.gram)),
                           moments.sum_label_x / moments.n)


def descend(moments: Moments, offset: float = 0.0, iterations: int = 50
            ) -> tuple[np.ndarray, list[float]]:
    """Full-batch gradient descent from zero weights, on y = label - offset.

    Returns the final weights and the RMSE recorded before each update.
    """
    if moments.n == 0:
        raise ValueError("cannot fit on an empty training table")
    _, b, a = moments.shifted(offset)
    w = np.zeros(len(b))
    history = []
    for i in range(iterations):
        history.append(math.sqrt(moments.sse(offset, w) / moments.n))
        w = w - (a @ w - b) / (moments.n * math.sqrt(i + 1))
    return w, history


def fit_linear(train: DataFrame, width: int, iterations: int = 50,
               method: str = "gram") -> LinearFit:
    """Run ``iterations`` full-batch gradient steps from zero weights.

    Both methods give the same weights; ``passes`` suits thousands of features.
    """
    if method == "gram":
        _, stats, bad = moments_by(train.withColumn("_all", F.lit(0)), width, "_all")
        _check_ragged(bad, width)
        if 0 not in stats:
            raise ValueError("cannot fit on an empty training table")
        w, history = descend(stats[0], 0.0, iterations)
        return LinearFit([float(v) for v in w], history, stats[0].n)
    if method == "passes":
        return _fit_passes(train, width, iterations)
    raise ValueError(f"unknown method {method!r}")


def _fit_passes(train: DataFrame, width: int, iterations: int) -> LinearFit:
    cached = train.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = cached.agg(F.count(F.lit(1)).alias("n"),
                            F.count_if(F.size("features") != width).alias("bad")).first()
        _check_ragged(counts["bad"], width)
        n = counts["n"]
        if n == 0:
            raise ValueError("cannot fit on an empty training table")
        w = [0.0] * width
        history = []
        x = F.col("features")
        for i in range(iterations):
            residual = dot(w, x) - F.col("label")
            row = cached.agg(F.sum(residual * residual).alias("sse"),
                             *[F.sum(residual * element(x, j)).alias(f"g{j}")
                               for j in range(width)]).first()
            history.append(math.sqrt(row["sse"] / n))
            step = 1.0 / (n * math.sqrt(i + 1))
            w = [w[j] - step * row[f"g{j}"] for j in range(width)]
        return LinearFit(w, history, n)
    finally:
        cached.unpersist()
