"""quarrykit: feature preparation, regression, text weighting and classification on Spark.

The library turns raw landing logs (one row per exported CSV line) into typed
tables, features, TF-IDF weights and evaluated models.  Every job is written
with the DataFrame API and ``pyspark.ml`` so that Catalyst plans it and the
work runs distributed; only small fitted statistics (a handful of numbers per
model) ever reach the Spark driver.
"""

__version__ = "0.1.0"
