"""Jobs over the account export log: typed rows, features, splits and models.

Functions take the session and the folder holding ``account_lines.parquet``.
Model jobs first write the current feature table to the session's checkpoint
folder, so every estimator pass reads a short, reliable lineage.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrykit.operators import accounts as acc
from quarrykit.operators import classify as clf
from quarrykit.operators import drift, history
from quarrykit.operators.metrics import error_rate, ranking_quality
from quarrykit.session import scratch_root
from quarrykit.sources.accounts import account_quarantine, account_rows, judge_account_lines
from quarrykit.sources.landing import landed_once, read_lines


def account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, f"{data_dir}/account_lines.parquet")


def judged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_account_lines(landed_once(account_lines(spark, data_dir)))


def account_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account rows, one per valid landed export line."""
    return account_rows(judged_accounts(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_quarantine(judged_accounts(spark, data_dir))


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.payment_features(account_ingest(spark, data_dir)).drop("export_date")


def account_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current features per account: the latest export wins."""
    return acc.latest_per_account(acc.payment_features(account_ingest(spark, data_dir)))


#: Starts of the months for which feature tables are rebuilt.
AS_OF_DATES = [datetime.date(2026, month, 1) for month in range(2, 10)]


def account_as_of(spark: SparkSession, data_dir: str, dates: list[datetime.date] = AS_OF_DATES) -> DataFrame:
    """The feature table as it was known at the start of each date, for training without hindsight."""
    rows = account_rows(judged_accounts(spark, data_dir), "landed_at")
    return history.as_of(acc.payment_features(rows, "landed_at"), dates)


def delay_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between payment-delay states from one month to the next, the basis for forecasting arrears."""
    return history.delay_moves(account_ingest(spark, data_dir))


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each export's accounts are from those of all earlier exports, feature by feature.

    The summaries are written first; the comparison reads nothing else.
    """
    path = f"{scratch_root(spark).rstrip('/')}/export-summaries-{uuid.uuid4().hex}"
    drift.summaries(acc.payment_features(account_ingest(spark, data_dir))).write.parquet(path)
    return drift.drift(spark.read.parquet(path))


def feature_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.assemble(account_feature_table(spark, data_dir))


def account_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.assign_split(account_feature_table(spark, data_dir).select("account_id")) \
        .select("account_id", "u", "split")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.label_index(account_feature_table(spark, data_dir))


def account_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: accounts, share, and mean delay, bill and paid."""
    per_label = account_feature_table(spark, data_dir).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.avg("delay").alias("mean_delay"),
        F.avg("bill").alias("mean_bill"), F.avg("paid").alias("mean_paid"))
    share = F.col("n_accounts") / per_label.agg(F.sum("n_accounts")).scalar()
    return per_label.select("label", "n_accounts", share.alias("share"),
                            "mean_delay", "mean_bill", "mean_paid")


def majority_class_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of always predicting the most common training label."""
    split = clf.assign_split(clf.assemble(account_feature_table(spark, data_dir)))
    train = split.where(F.col("split") == "train")
    majority = (train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("n").desc(), F.col("label").asc()).limit(1)
                .select("label").scalar())
    test = F.col("split") == "test"
    return split.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.avg(F.when(test, F.when(F.col("label") == majority, 0.0).otherwise(1.0)))
        .alias("test_error")).select(majority.alias("majority_label"), "n_train", "n_test",
                                     "test_error")


# ------------------------------------------------------------------ models

class ModelData:
    """Assembled accounts written once, split, with both indexers fitted on all rows."""

    def __init__(self, spark: SparkSession, data_dir: str | None, table: DataFrame | None = None):
        if table is None:
            scratch_root(spark)
            table = account_feature_table(spark, data_dir).checkpoint(eager=True)
        self.vectors = clf.with_vectors(clf.assign_split(clf.assemble(table)))
        self.train = self.vectors.where(F.col("split") == "train")
        self.test = self.vectors.where(F.col("split") == "test")
        self.indexers = clf.fit_indexers(self.vectors)
        self.spark = spark

    @classmethod
    def from_table(cls, spark: SparkSession, table: DataFrame) -> "ModelData":
        """Model inputs from an already written feature table."""
        return cls(spark, None, table)

    def tree(self, model: str):
        fitted = clf.fit_tree(self.train, self.indexers, model)
        return fitted, clf.score(fitted, self.test, self.indexers)

    def naive_bayes(self):
        fitted = clf.fit_naive_bayes(self.train, self.indexers)
        return fitted, clf.score_naive_bayes(fitted, self.test, self.indexers)

    def all_models(self, names: tuple[str, ...] = (*clf.TREE_MODELS, "naive_bayes"),
                   with_errors: bool = True) -> dict:
        """Fit the named models as concurrent Spark jobs.

        The fits are independent, so submitting them from separate threads
        lets the scheduler interleave their stages instead of leaving cores
        idle between the many small stages of each tree fit.  Returns
        name -> (fitted model, scored test rows, test error or None).
        """
        from concurrent.futures import ThreadPoolExecutor

        def run(name):
            fitted, scored = self.naive_bayes() if name == "naive_bayes" else self.tree(name)
            return name, (fitted, scored, error_of(scored) if with_errors else None)

        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            done = dict(pool.map(run, names))
        return {name: done[name] for name in names}


def feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of the features with at most four distinct values."""
    vectors = clf.with_vectors(clf.assemble(account_feature_table(spark, data_dir)))
    return clf.feature_categories(spark, clf.fit_feature_indexer(vectors))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelData(spark, data_dir).tree("random_forest")[1]


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelData(spark, data_dir).tree("decision_tree")[1]


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelData(spark, data_dir).tree("boosted_trees")[1]


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelData(spark, data_dir).naive_bayes()[1]


def naive_bayes_params(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ModelData(spark, data_dir)
    fitted, _ = data.naive_bayes()
    return clf.naive_bayes_parameters(spark, fitted, data.indexers)


def error_of(scored: DataFrame) -> float | None:
    """Share of scored rows whose prediction differs from the label."""
    return scored.agg(error_rate(F.col("label"), F.col("prediction"))).first()[0]


def tree_model_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees, depth and nodes of each fitted tree model, with its test error."""
    data = ModelData(spark, data_dir)
    models = data.all_models(tuple(clf.TREE_MODELS))
    rows = []
    for name in clf.TREE_MODELS:
        fitted, _, err = models[name]
        n_trees, depth, nodes = clf.model_size(fitted)
        rows.append((name, n_trees, depth, nodes, err))
    return spark.createDataFrame(
        rows, "model string, n_trees int, max_depth int, total_nodes bigint, test_error double")


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, test accounts counted by (label, prediction)."""
    data = ModelData(spark, data_dir)
    scored = [s.withColumn("model", F.lit(name))
              for name, (_, s, _) in data.all_models(with_errors=False).items()]
    union = scored[0]
    for part in scored[1:]:
        union = union.unionByName(part)
    return union.groupBy("model", "label", "prediction").agg(
        F.count(F.lit(1)).alias("n_accounts"))


def account_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default risk of every account in the newest export, learned from the earlier exports.

    The fitted model is written to the shared scratch folder, and the accounts are scored with it
    as read back.  Of several rows for one account and export the largest line_id counts.
    """
    root = scratch_root(spark)
    rows = acc.latest_per_account(acc.payment_features(account_ingest(spark, data_dir)), "export_date")
    vectors = clf.with_vectors(clf.assemble(rows, "export_date")).checkpoint()
    newest = vectors.agg(F.max("export_date")).first()[0]
    past = vectors.where(F.col("export_date") < F.lit(newest))
    if past.isEmpty():
        return spark.createDataFrame([], "account_id bigint, label double, prediction double, risk double")
    path = f"{root}/risk-model-{uuid.uuid4().hex}"
    clf.fit_risk_model(past).write().save(path)
    return clf.risk_scores(PipelineModel.load(path), vectors.where(F.col("export_date") == F.lit(newest)))


def risk_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored accounts of the newest export by risk, and how many defaulters each depth catches."""
    return ranking_quality(account_risk_scoring(spark, data_dir).select("account_id", "label", "risk"))


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the four classifiers on one shared split."""
    data = ModelData(spark, data_dir)
    counts = data.vectors.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                              F.count_if(F.col("split") == "test").alias("n_test")).first()
    rows = [(name, counts["n_train"], counts["n_test"], err)
            for name, (_, _, err) in data.all_models().items()]
    return spark.createDataFrame(
        rows, "model string, n_train bigint, n_test bigint, test_error double")


# ------------------------------------------------------------------- merges

MERGE_CUTOFF = "2026-04-01 00:00:00Z"


def account_feature_merge(spark: SparkSession, data_dir: str, cutoff: str = MERGE_CUTOFF
                          ) -> DataFrame:
    """Build the table from lines landed before the cutoff, then merge the rest.

    The merged table equals the one built from the whole log at once.
    """
    from quarrykit.plans.account_store import AccountFeatureStore

    store = AccountFeatureStore(spark, f"{scratch_root(spark)}/account-merge-{uuid.uuid4().hex}")
    lines = account_lines(spark, data_dir)
    cut = F.to_timestamp(F.lit(cutoff))
    store.merge(lines.where(F.col("landed_at") < cut), 0)
    store.merge(lines.where(F.col("landed_at") >= cut), 1)
    return store.features(1)
