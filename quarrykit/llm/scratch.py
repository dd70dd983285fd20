"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from quarrykit.session import scratch_root


def shared_folder(spark) -> str:
    """A new folder name under the shared scratch folder; the first write creates it."""
    return f"{scratch_root(spark).rstrip('/')}/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write a table once and read it back.

    Later steps then neither repeat its work nor depend on executors that may be lost.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
