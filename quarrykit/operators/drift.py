"""How far the accounts of an export are from those of earlier exports, told from small stored summaries.

A summary is a KLL quantile sketch of each feature.  Sketches of different exports merge, so past
exports are never read again, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarrykit.operators.accounts import FEATURE_COLUMNS

#: Size of the sketches: ranks are off by less than 0.002, and right for up to so many rows.
SKETCH_SIZE = 2000
#: Distributions are compared by so many quantiles, which adds an error below one 500th.
QUANTILES = 500


def summaries(features: DataFrame) -> DataFrame:
    """One row per export and feature: export_date, feature, n_rows and sketch.  Rows without a date are left out.

    Tasks sketch their own rows first, so only sketches are shuffled.
    """
    sketches = [F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in FEATURE_COLUMNS]
    return (features.where(F.col("export_date").isNotNull()).groupBy("export_date")
            .agg(F.count(F.lit(1)).alias("n_rows"), *sketches)
            .unpivot(["export_date", "n_rows"], FEATURE_COLUMNS, "feature", "sketch"))


def drift(stored: DataFrame) -> DataFrame:
    """Compare every export but the first with all earlier ones together, feature by feature.

    ``drift`` is the greatest difference between the shares of rows at or below any value: 0 for equal
    distributions, 1 for disjoint ones.  Summaries of late rows may be stored beside those of their export;
    they are merged first.
    """
    exports = stored.groupBy("feature", "export_date").agg(
        F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    # One small row per export in each of these windows.
    by_date = Window.partitionBy("feature").orderBy("export_date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    paired = exports.select("*", F.sum("n_rows").over(before).alias("n_earlier"),
                            F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(before).alias("earlier"))
    # The i-th quantile is the smallest value that i in QUANTILES rows do not exceed, so counting the
    # quantiles up to a value gives its share of rows.
    ranks = F.array(*[F.lit(i / QUANTILES) for i in range(1, QUANTILES + 1)])

    def steps(sketch: str, up: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks),
                           lambda value: F.struct(value.alias("value"), F.lit(up).alias("up")))

    key = ["export_date", "feature", "n_rows", "n_earlier"]
    # The first export has nothing to be compared with, not even an empty sketch that could be asked.
    values = (paired.select(*key, F.inline(F.when(F.col("n_earlier") > 0, F.concat(steps("sketch", 1), steps("earlier", -1)))))
              .withColumn("apart", F.sum("up").over(Window.partitionBy("export_date", "feature").orderBy("value"))))
    return values.groupBy(*key).agg((F.max(F.abs("apart")) / QUANTILES).alias("drift"))
