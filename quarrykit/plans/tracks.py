"""Jobs over the track landing log: points, exploration, baseline, regression.

Every function takes the session and the folder holding ``track_lines.parquet``
and returns a DataFrame; nothing is collected except the small statistics a
model is fitted from.
"""

from __future__ import annotations

import math
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarrykit.functions.vectors import dot, element, l2_normalize
from quarrykit.operators import eras, prepare, regression
from quarrykit.sources.landing import landed_once, read_lines
from quarrykit.sources.tracks import N_FEATURES, judge_track_lines, track_points, track_quarantine

SPLIT_NAMES = list(prepare.YEAR_SPLITS)
ITERATIONS = 50


def track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, f"{data_dir}/track_lines.parquet")


def judged_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_track_lines(landed_once(track_lines(spark, data_dir)))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed year-labelled points, one per valid landed line."""
    return track_points(judged_tracks(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected track lines with their reason."""
    return track_quarantine(judged_tracks(spark, data_dir))


def label_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.label_min(points(spark, data_dir))


def label_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.label_shift(points(spark, data_dir))


def l2_normalize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.normalize_rows(prepare.label_shift(points(spark, data_dir)), N_FEATURES)


def feature_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.feature_slice(points(spark, data_dir), 5)


def points_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.assign_split(points(spark, data_dir), "line_id").select("line_id", "u", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.split_counts(prepare.assign_split(points(spark, data_dir), "line_id"),
                                SPLIT_NAMES)


def feature_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.minmax_scale(points(spark, data_dir), N_FEATURES)


def feature_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.feature_cells(points(spark, data_dir), 2)


# ---------------------------------------------------------------- baseline

def _label_moments(split_points: DataFrame) -> DataFrame:
    """One row: per split count, mean and population variance of the label,
    plus the smallest label overall.  Partial aggregates per split keep the
    shuffle to a few rows per task."""
    per_split = split_points.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean"),
        F.var_pop("label").alias("var"), F.min("label").alias("lo"))
    cols = [F.min("lo").alias("min_label")]
    for name in SPLIT_NAMES:
        hit = F.col("split") == name
        cols += [F.coalesce(F.max(F.when(hit, F.col("n"))), F.lit(0)).alias(f"n_{name}"),
                 F.max(F.when(hit, F.col("mean"))).alias(f"mean_{name}"),
                 F.max(F.when(hit, F.col("var"))).alias(f"var_{name}")]
    return per_split.agg(*cols)


def year_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_report(points(spark, data_dir))


def baseline_report(pts: DataFrame) -> DataFrame:
    """RMSE of always predicting the mean shifted training year, per split.

    The shift cancels in the error: (y - baseline) = (label - mean train label),
    so the split's mean squared error is var(label) + (mean label - mean train
    label)^2.  One aggregate pass gives every number of the report.
    """
    moments = _label_moments(prepare.assign_split(pts, "line_id"))
    baseline = F.col("mean_train") - F.col("min_label")
    rows = []
    for name in SPLIT_NAMES:
        gap = F.col(f"mean_{name}") - F.col("mean_train")
        mse = F.col(f"var_{name}") + gap * gap
        rows.append(F.struct(F.lit(name).alias("split"), F.col(f"n_{name}").alias("n_rows"),
                             baseline.alias("baseline"), F.sqrt(mse).alias("rmse")))
    return moments.select(F.inline(F.array(*rows)))


def _shifted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.assign_split(prepare.label_shift(points(spark, data_dir)), "line_id")


def residuals_of_baseline(pts: DataFrame) -> DataFrame:
    """Test points with the baseline prediction, squared error and its 0-1 intensity."""
    shifted = prepare.assign_split(prepare.label_shift(pts), "line_id")
    base = shifted.where(F.col("split") == "train").select(F.avg("label")).scalar()
    test = (shifted.where(F.col("split") == "test")
            .select("line_id", F.col("label").alias("actual"), base.alias("predicted"))
            .withColumn("squared_error", prepare.squared_error(F.col("actual"),
                                                               F.col("predicted"))))
    bounds = prepare.fitted_bounds(test.agg(F.min("squared_error").alias("lo"),
                                            F.max("squared_error").alias("hi")))
    lo = F.lit(bounds.get("lo")).cast("double")
    hi = F.lit(bounds.get("hi")).cast("double")
    return test.withColumn("intensity", prepare.minmax_value(F.col("squared_error"), lo, hi))


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    moments = _label_moments(prepare.assign_split(points(spark, data_dir), "line_id"))
    return moments.select(F.col("n_train").alias("n_train"),
                          (F.col("mean_train") - F.col("min_label")).alias("baseline"))


def baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return residuals_of_baseline(points(spark, data_dir))


# -------------------------------------------------------------- regression

def fitted_regression(spark: SparkSession, data_dir: str):
    return fit_points(points(spark, data_dir))


def fit_points(pts: DataFrame):
    """(offset, per-split moments, final weights, training history) from one pass.

    Features are scaled to unit length inside the aggregate; the label offset
    (smallest label over all points) comes from the same pass.
    """
    split_points = prepare.assign_split(pts, "line_id").select(
        "split", "label", l2_normalize(F.col("features"), N_FEATURES).alias("features"))
    offset, stats, _ = regression.moments_by(split_points, N_FEATURES, "split")
    train = stats.get("train")
    if train is None or train.n == 0:
        raise ValueError("the training split is empty")
    w, history = regression.descend(train, offset, ITERATIONS)
    return offset, stats, w, history


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, w, history = fitted_regression(spark, data_dir)
    return regression.LinearFit(list(map(float, w)), history, 0).weights_frame(spark)


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, w, history = fitted_regression(spark, data_dir)
    return regression.LinearFit(list(map(float, w)), history, 0).curve_frame(spark)


def year_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_report(spark, fitted_regression(spark, data_dir))


def regression_report(spark: SparkSession, fitted) -> DataFrame:
    """Train, validation and test RMSE of the 50-step no-intercept model."""
    offset, stats, w, _ = fitted
    rows = []
    for name in SPLIT_NAMES:
        m = stats.get(name)
        if m is None or m.n == 0:
            rows.append((name, 0, None))
        else:
            rows.append((name, m.n, math.sqrt(m.sse(offset, w) / m.n)))
    return spark.createDataFrame(rows, "split string, n_rows bigint, rmse double")


WIDTHS = [2, 5, N_FEATURES]


def regression_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50-step model fitted on the first k unit-scaled features, k = 2, 5, 12.

    Vectors are scaled to unit length over all 12 features and then cut, as
    the quick experiments on sliced features do.  Every width's sums are a
    sub-block of the same 12-feature moments, so one pass serves all widths.
    """
    offset, stats, _, _ = fitted_regression(spark, data_dir)
    rows = []
    for k in WIDTHS:
        w, _ = regression.descend(stats["train"].leading(k), offset, ITERATIONS)
        for name in SPLIT_NAMES:
            m = stats.get(name)
            if m is None or m.n == 0:
                rows.append((k, name, 0, None))
            else:
                rows.append((k, name, m.n, math.sqrt(m.leading(k).sse(offset, w) / m.n)))
    return spark.createDataFrame(rows, "width int, split string, n_rows bigint, rmse double")


PENALTIES = [0.00001, 0.001, 0.1]


def year_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six linear year models, with and without products of features, and the one that validates best.

    Each is fitted on the training split alone.  One pass over the points gives the sums from
    which all are fitted and judged.  The lowest validation error wins, then the lower degree, then
    the larger penalty.
    """
    shifted = _shifted_split(spark, data_dir).select(
        "split", "label", l2_normalize(F.col("features"), N_FEATURES).alias("features"))
    stats = regression.product_moments(shifted, "split")
    rows = []
    for degree, width in ((1, N_FEATURES), (2, None)) if "train" in stats else ():
        part = {name: m.leading(width) for name, m in stats.items()}
        for penalty in PENALTIES:
            w = regression.ridge(part["train"], penalty)
            rows.append((degree, penalty, *[math.sqrt(part[name].sse(0.0, w) / part[name].n) if name in part else None
                                            for name in SPLIT_NAMES]))
    best = min((r for r in rows if r[3] is not None), key=lambda r: (r[3], r[0], -r[1]), default=None)
    return spark.createDataFrame([(*r, r is best) for r in rows], "degree int, penalty double, train_rmse double, "
                                 "validation_rmse double, test_rmse double, chosen boolean")


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test point with its shifted label, prediction and squared error."""
    offset, _, w, _ = fitted_regression(spark, data_dir)
    split_points = prepare.assign_split(points(spark, data_dir), "line_id")
    x = l2_normalize(F.col("features"), N_FEATURES)
    return (split_points.where(F.col("split") == "test")
            .select("line_id", (F.col("label") - F.lit(offset)).alias("actual"),
                    dot(list(w), x).alias("predicted"))
            .withColumn("squared_error", prepare.squared_error(F.col("actual"),
                                                               F.col("predicted"))))


def gradient_sum(spark: SparkSession, data_dir: str, weights: list[float] | None = None
                 ) -> DataFrame:
    """Sum over train of (w.x - y) * x_j for unit-length x and shifted y."""
    weights = weights or [1.0] * N_FEATURES
    shifted = _shifted_split(spark, data_dir)
    unit = prepare.normalize_rows(shifted.where(F.col("split") == "train"), N_FEATURES)
    return regression.gradient_terms(unit, weights)


def linear_predict(spark: SparkSession, data_dir: str, weights: list[float] | None = None
                   ) -> DataFrame:
    """Raw points scored with w.x; by default w_j = j."""
    weights = weights or [float(j) for j in range(1, N_FEATURES + 1)]
    return regression.predict(points(spark, data_dir), weights)


# ------------------------------------------------------------ exploration

def top_lines(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """The k greatest raw lines in code-point order, headers and bad lines included."""
    kept = landed_once(track_lines(spark, data_dir)).where(F.col("line").isNotNull())
    top = kept.select("line").orderBy(F.col("line").desc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("line").desc()))
    return top.select(rank.cast("int").alias("rank"), "line")


def points_preview(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    top = points(spark, data_dir).select("line_id", "label", "features") \
        .orderBy("line_id").limit(k)
    rank = F.row_number().over(Window.orderBy("line_id"))
    return top.select(rank.cast("int").alias("rank"), "line_id", "label", "features")


def year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per year with their share of all points."""
    counts = points(spark, data_dir).groupBy(F.col("label").alias("year")) \
        .agg(F.count(F.lit(1)).alias("n_points"))
    total = counts.agg(F.sum("n_points")).scalar()
    return counts.withColumn("share", F.col("n_points") / total)


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of each feature.

    One ``Summarizer`` aggregate over the feature vectors gives every metric of
    every feature; the standard deviation is null below two points.
    """
    vec = points(spark, data_dir).select(array_to_vector("features").alias("v"))
    s = vec.agg(Summarizer.metrics("count", "min", "max", "mean", "variance")
                .summary(F.col("v")).alias("s")).select(
        F.col("s.count").alias("n"), vector_to_array(F.col("s.min")).alias("lo"),
        vector_to_array(F.col("s.max")).alias("hi"), vector_to_array(F.col("s.mean")).alias("mu"),
        vector_to_array(F.col("s.variance")).alias("var"))
    rows = F.array(*[F.struct(
        F.lit(j + 1).alias("feature"), F.col("n").alias("n"), F.get("lo", j).alias("min_value"),
        F.get("hi", j).alias("max_value"), F.get("mu", j).alias("mean_value"),
        F.when(F.col("n") >= 2, F.sqrt(F.get("var", j))).alias("stddev"))
        for j in range(N_FEATURES)])
    return s.select(F.inline(rows))


def year_change_points(spark: SparkSession, data_dir: str, n_eras: int = 5) -> DataFrame:
    """The division of the release years into eras whose tracks sound most alike."""
    unit = prepare.normalize_rows(points(spark, data_dir), N_FEATURES)
    return spark.createDataFrame(
        eras.best_division(eras.year_sums(unit, N_FEATURES), n_eras),
        "era int, first_year double, last_year double, n_points bigint, mean_features array<double>")
