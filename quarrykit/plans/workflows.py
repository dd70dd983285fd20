"""End-to-end jobs that read landing logs and write their results as tables.

Each job validates the raw lines once, writes the typed rows and the
quarantined lines, then computes its report from the written typed table, so
the parse is never repeated and later stages read a short lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrykit.operators import accounts as acc
from quarrykit.operators import classify as clf
from quarrykit.operators import text
from quarrykit.plans import tracks
from quarrykit.plans.accounts import ModelData
from quarrykit.sources.accounts import account_quarantine, account_rows, judge_account_lines
from quarrykit.sources.catalog import catalog_quarantine, catalog_records, judge_catalog_lines
from quarrykit.sources.landing import first_copies, read_lines, read_stop_words, read_text_lines
from quarrykit.sources.tracks import judge_track_lines, track_points, track_quarantine


def lines_of(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """Landing rows from a landing log (one copy kept per landed line) or,
    with ``text=True``, from plain text files (every line as it is)."""
    if text:
        return read_text_lines(spark, path).drop("source")
    return first_copies(read_lines(spark, path))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _split_outputs(judged: DataFrame, outputs: dict[str, DataFrame]) -> None:
    """Write several outputs of one judged table without parsing twice."""
    judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for path, df in outputs.items():
            _write(df, path)
    finally:
        judged.unpersist()


def ingest_tracks(spark: SparkSession, lines_path: str, out_dir: str, text: bool = False
                  ) -> DataFrame:
    """Write typed points and quarantined lines; return the written points."""
    judged = judge_track_lines(lines_of(spark, lines_path, text))
    _split_outputs(judged, {f"{out_dir}/points": track_points(judged),
                            f"{out_dir}/quarantine": track_quarantine(judged)})
    return spark.read.parquet(f"{out_dir}/points")


def ingest_catalog(spark: SparkSession, feed_paths: list[str], out_dir: str, text: bool = False
                   ) -> DataFrame:
    """Write product records of one or more catalog feeds and their rejects.

    Landing logs carry their feed name; plain files are named feed_1, feed_2...
    """
    if text:
        lines = read_text_lines(spark, *feed_paths)
    else:
        parts = [read_lines(spark, p, catalog=True) for p in feed_paths]
        lines = first_copies(reduce(DataFrame.unionByName, parts))
    judged = judge_catalog_lines(lines)
    _split_outputs(judged, {f"{out_dir}/records": catalog_records(judged),
                            f"{out_dir}/quarantine": catalog_quarantine(judged)})
    return spark.read.parquet(f"{out_dir}/records")


def ingest_accounts(spark: SparkSession, lines_path: str, out_dir: str, text: bool = False
                    ) -> DataFrame:
    """Write typed account rows and rejects; return the written rows."""
    judged = judge_account_lines(lines_of(spark, lines_path, text))
    _split_outputs(judged, {f"{out_dir}/accounts": account_rows(judged),
                            f"{out_dir}/quarantine": account_quarantine(judged)})
    return spark.read.parquet(f"{out_dir}/accounts")


def write_keyed(table: DataFrame, path: str, key: str = "account_id") -> None:
    """Write a table range-partitioned and sorted by its key.

    Files then cover disjoint key ranges and row groups carry tight min/max
    statistics, so a lookup or merge by key reads only the files it needs.
    """
    table.repartitionByRange(key).sortWithinPartitions(key).write.mode("errorifexists") \
        .parquet(path)


def account_features(spark: SparkSession, lines_path: str, out_dir: str, text: bool = False
                     ) -> DataFrame:
    """Typed rows, rejects, and the current feature table keyed by account_id."""
    rows = ingest_accounts(spark, lines_path, out_dir, text)
    write_keyed(acc.latest_per_account(acc.payment_features(rows)), f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")


def year_baseline(spark: SparkSession, lines_path: str, out_dir: str, text: bool = False
                  ) -> DataFrame:
    """Baseline report per split; side output: test residuals."""
    pts = ingest_tracks(spark, lines_path, out_dir, text)
    _write(tracks.residuals_of_baseline(pts), f"{out_dir}/test_residuals")
    _write(tracks.baseline_report(pts), f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def year_regression(spark: SparkSession, lines_path: str, out_dir: str, text: bool = False
                    ) -> DataFrame:
    """50-step regression report per split; side outputs: curve and weights."""
    from quarrykit.operators.regression import LinearFit

    pts = ingest_tracks(spark, lines_path, out_dir, text)
    fitted = tracks.fit_points(pts)
    _, _, w, history = fitted
    fit = LinearFit([float(v) for v in w], history, 0)
    _write(fit.curve_frame(spark), f"{out_dir}/training_curve")
    _write(fit.weights_frame(spark), f"{out_dir}/weights")
    _write(tracks.regression_report(spark, fitted), f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def catalog_tfidf(spark: SparkSession, feed_paths: list[str], stop_words_path: str,
                  out_dir: str, plain: bool = False) -> DataFrame:
    """TF-IDF over the merged feeds; side output: the IDF histogram."""
    records = ingest_catalog(spark, feed_paths, out_dir, plain)
    tf = text.term_frequency(text.with_tokens(records), read_stop_words(spark, stop_words_path, text=plain))
    idf = text.idf(text.document_frequency(tf), text.document_count(records))
    _write(idf, f"{out_dir}/idf")
    idf = spark.read.parquet(f"{out_dir}/idf")
    _write(text.idf_histogram(idf), f"{out_dir}/idf_histogram")
    _write(text.tfidf(tf, idf), f"{out_dir}/tfidf")
    return spark.read.parquet(f"{out_dir}/tfidf")


def classifier_comparison(spark: SparkSession, lines_path: str, out_dir: str,
                          text: bool = False) -> DataFrame:
    """Four classifiers on one split; side outputs: feature table and model sizes."""
    table = account_features(spark, lines_path, out_dir, text)
    data = ModelData.from_table(spark, table)
    counts = data.vectors.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                              F.count_if(F.col("split") == "test").alias("n_test")).first()
    models = data.all_models()
    results = [(name, counts["n_train"], counts["n_test"], err)
               for name, (_, _, err) in models.items()]
    sizes = [(name, *clf.model_size(models[name][0]), models[name][2]) for name in clf.TREE_MODELS]
    _write(spark.createDataFrame(sizes, "model string, n_trees int, max_depth int, "
                                        "total_nodes bigint, test_error double"),
           f"{out_dir}/model_sizes")
    _write(spark.createDataFrame(results, "model string, n_train bigint, n_test bigint, "
                                          "test_error double"), f"{out_dir}/comparison")
    return spark.read.parquet(f"{out_dir}/comparison")
