"""A versioned per-account feature table that accepts merges of new exports.

Layout under one root folder, each version written once:

* ``features/v=<n>``   full table after merge n (one row per account)
* ``ledger/v=<n>``     every landed line merge n consumed (file_name, line_no), by export day
* ``quarantine/v=<n>`` lines of merge n rejected by the account parser

A merge reads version n-1, ignores incoming copies of lines already in the
ledger (looked up among the export days that come in), parses and derives features as the batch ingest does, and upserts by
account_id: an account is replaced only by a later export date, or the same
date and a larger line_id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrykit.operators import accounts as acc
from quarrykit.sources.accounts import account_quarantine, account_rows, judge_account_lines
from quarrykit.sources.landing import LINE_KEY, export_day, first_copies, same_days

TABLE_SCHEMA = ("account_id bigint, export_date date, line_id bigint, attr_1 double, "
                "attr_2 double, attr_3 double, attr_4 double, delay double, bill double, "
                "paid double, label double")

LEDGER_SCHEMA = "file_name string, line_no int, v int, export_day string"


class AccountFeatureStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, kind: str, version: int) -> str:
        return f"{self.root}/{kind}/v={version}"

    def features(self, version: int) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMA).parquet(self.path("features", version))

    def _ledger_before(self, version: int, lines: DataFrame) -> DataFrame:
        """Lines consumed before, of the export days that occur in ``lines``."""
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/ledger")
        return same_days(ledger.where(F.col("v") < version), lines).select(*LINE_KEY)

    def merge(self, lines: DataFrame, version: int) -> None:
        """Write version ``version`` from version-1 (or nothing) plus ``lines``.

        The new lines are judged once and kept (memory, then disk) while the
        ledger, the quarantine and the merged table are written from them.
        """
        lines = lines.withColumn("export_day", export_day(F.col("file_name")))
        judged = first_copies(judge_account_lines(lines))
        if version > 0:
            judged = judged.join(self._ledger_before(version, lines), LINE_KEY, "left_anti")
        judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            judged.select(*LINE_KEY, "line_id", "outcome", "export_day").write.mode("errorifexists") \
                .partitionBy("export_day").parquet(self.path("ledger", version))
            account_quarantine(judged).write.mode("errorifexists") \
                .parquet(self.path("quarantine", version))
            incoming = acc.payment_features(account_rows(judged))
            if version > 0:
                merged = acc.upsert_latest(self.features(version - 1), incoming)
            else:
                merged = acc.latest_per_account(incoming)
            merged.select(*acc.TABLE_COLUMNS).write.mode("errorifexists") \
                .parquet(self.path("features", version))
        finally:
            judged.unpersist()

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine")
