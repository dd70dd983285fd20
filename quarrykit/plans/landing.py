"""Ingestion outcome report across the three landing logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrykit.sources.accounts import judge_account_lines
from quarrykit.sources.catalog import judge_catalog_lines
from quarrykit.sources.landing import first_copies, read_lines
from quarrykit.sources.tracks import judge_track_lines

JUDGES = {
    "track_lines": (judge_track_lines, False),
    "catalog_lines": (judge_catalog_lines, True),
    "account_lines": (judge_account_lines, False),
}


def outcome_counts(judged: DataFrame, table_name: str) -> DataFrame:
    """Rows per outcome of one table, plus the duplicates, from a single pass.

    ``judged`` carries ``n_copies`` (rows per landed line), so the copies that
    were not kept are counted by the same aggregate as the outcomes.
    """
    per = judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum(F.col("n_copies") - 1).alias("dups"))
    one = per.agg(F.collect_list(F.struct(F.col("outcome"), F.col("n"))).alias("o"),
                  F.coalesce(F.sum("dups"), F.lit(0)).alias("dups"))
    dup = F.array(F.struct(F.lit("duplicate").alias("outcome"), F.col("dups").alias("n")))
    rows = one.select(F.explode(F.concat("o", F.when(F.col("dups") > 0, dup)
                                         .otherwise(F.array().cast(
                                             "array<struct<outcome:string,n:bigint>>"))))
                      .alias("r"))
    return rows.select(F.lit(table_name).alias("table_name"), F.col("r.outcome").alias("outcome"),
                       F.col("r.n").cast("bigint").alias("n_lines"))


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every landed row fared: accepted, duplicate, skipped or a reason."""
    parts = []
    for table, (judge, catalog) in JUDGES.items():
        lines = read_lines(spark, f"{data_dir}/{table}.parquet", catalog=catalog)
        parts.append(outcome_counts(first_copies(judge(lines), with_copies=True), table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
