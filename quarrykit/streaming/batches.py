"""Exactly-once tables written by ``foreachBatch`` micro-batches.

Every micro-batch writes its rows under ``<table>/batch=<id>/attempt=<a>``
and, once all its tables are written, appends one row (batch, attempt) to a
commit log.  Readers see only committed attempts.  A batch that Structured
Streaming replays after a restart finds its commit and does nothing; one
that crashed before committing is simply written again under a new attempt,
and the abandoned attempt stays invisible.  Nothing is ever overwritten or
deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([T.StructField("batch", T.LongType()),
                              T.StructField("attempt", T.StringType())])


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        """Committed (batch, attempt) pairs; the first attempt wins if ever repeated."""
        log = self._read(f"{self.root}/_commits", COMMIT_SCHEMA)
        return log.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, batch_id: int) -> bool:
        return self.commits().where(F.col("batch") == batch_id).limit(1).count() > 0

    def begin(self) -> str:
        return "a" + uuid.uuid4().hex

    def append(self, name: str, df: DataFrame, batch_id: int, attempt: str,
               partition_by: tuple[str, ...] = ()) -> None:
        (df.withColumn("batch", F.lit(batch_id).cast("bigint"))
         .withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("batch", "attempt", *partition_by)
         .parquet(f"{self.root}/{name}"))

    def commit(self, batch_id: int, attempt: str) -> None:
        marker = self.spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Committed rows of a table (optionally only batches before ``before``)."""
        full = T.StructType(list(schema.fields) + list(COMMIT_SCHEMA.fields))
        rows = self._read(f"{self.root}/{name}", full)
        commits = self.commits()
        if before is not None:
            rows = rows.where(F.col("batch") < before)
            commits = commits.where(F.col("batch") < before)
        return rows.join(commits, ["batch", "attempt"], "left_semi").drop("batch", "attempt")

    def latest(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Rows of the newest committed batch of a snapshot table, which every batch writes anew.

        The batch is looked up first, so that only its own folder is read.
        """
        commits = self.commits()
        if before is not None:
            commits = commits.where(F.col("batch") < before)
        newest = commits.orderBy(F.desc("batch")).first()
        if newest is None:
            return self.spark.createDataFrame([], schema)
        return self.written(name, schema, newest["batch"], newest["attempt"])

    def written(self, name: str, schema: T.StructType, batch_id: int, attempt: str) -> DataFrame:
        """Rows that one attempt of a batch wrote, committed or not."""
        full = T.StructType(list(schema.fields) + list(COMMIT_SCHEMA.fields))
        rows = self._read(f"{self.root}/{name}", full)
        return rows.where((F.col("batch") == batch_id) & (F.col("attempt") == attempt)).drop("batch", "attempt")
