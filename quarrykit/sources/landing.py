"""Landing logs: one row per line of an exported CSV file, as it landed.

A landed line is identified by (file_name, line_no).  Files may be delivered
again later and single rows may be written twice, so every ingest first keeps
one copy per landed line: the one with the earliest ``landed_at``, then the
smallest ``line_id``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quarrykit.session import scratch_root

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

CATALOG_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

STOP_WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

LINE_KEY = ["file_name", "line_no"]


def read_lines(spark: SparkSession, path: str, catalog: bool = False) -> DataFrame:
    """Read a landing log with its fixed schema (no inference)."""
    schema = CATALOG_LINE_SCHEMA if catalog else LINE_SCHEMA
    return spark.read.schema(schema).parquet(path)


def first_copies(lines: DataFrame, with_copies: bool = False) -> DataFrame:
    """Keep one copy of every landed line (earliest landing, then smallest id).

    One aggregate with map-side combining makes the choice: a line copied many
    times collapses before the shuffle.  Each column is an aggregate of its
    own, so that those a query does not use never reach the shuffle.  Parse
    the lines first, then: the raw text stays behind.  ``with_copies`` adds
    ``n_copies``, the number of rows the landed line had, so duplicates can be
    counted in the same pass.
    """
    order = F.struct("landed_at", "line_id")
    place = {"landed_at": F.min(order)["landed_at"], "line_id": F.min(order)["line_id"]}
    aggs = [place.get(c, F.min_by(c, order)).alias(c) for c in lines.columns if c not in LINE_KEY]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("n_copies"))
    return lines.groupBy(*LINE_KEY).agg(*aggs).select(
        *lines.columns, *(["n_copies"] if with_copies else []))


def landed_once(lines: DataFrame) -> DataFrame:
    """The same choice as ``first_copies`` for a whole landing log, where most lines have one copy.

    A first look at the keys alone, as hashes of fixed width, tells which lines have more.  Only
    these are shuffled and put in order; all others pass straight through.  Lines that share a hash by
    chance take the longer way and stay as well.
    """
    key = F.xxhash64(*LINE_KEY)
    repeated = (lines.groupBy(key.alias("repeated")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select("repeated"))
    place = F.row_number().over(Window.partitionBy(*LINE_KEY).orderBy("landed_at", "line_id"))
    chosen = (lines.join(repeated, key == F.col("repeated"), "left_semi").withColumn("place", place)
              .where("place = 1").drop("place"))
    return lines.join(repeated, key == F.col("repeated"), "left_anti").unionByName(chosen)


def first_of_each(lines: DataFrame) -> DataFrame:
    """The same choice as ``first_copies`` for lines that were dealt to tasks by ``LINE_KEY``.

    All copies of a line lie in one task then, as many as its file had deliveries.  Nothing more is
    shuffled, and what is grouped by the same key later finds its rows in place.
    """
    place = F.row_number().over(Window.partitionBy(*LINE_KEY).orderBy("landed_at", "line_id"))
    return lines.withColumn("place", place).where("place = 1").drop("place")


def export_day(file_name) -> F.Column:
    """The export date in a file's path, as text; 'none' where there is none."""
    day = F.regexp_extract(file_name, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(day == "", F.lit("none")).otherwise(day)


def same_days(history: DataFrame, lines: DataFrame) -> DataFrame:
    """The part of a history partitioned by ``export_day`` that has the export days of some lines.

    Copies of a line share their export day, so no other partition is read, however far apart the days
    lie.  There are no more of them than days in the calendar.
    """
    days = [r[0] for r in lines.select("export_day").distinct().collect()]
    return history.where(F.col("export_day").isin(days))


def read_text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Plain text files of one or more feeds as landing rows: one row per line, nothing parsed.

    ``source`` is feed_1, feed_2... in the order of ``paths``, ``file_name`` the path of the file,
    ``line_no`` the line's place in it from 1 and ``line_id`` its place among the lines of all
    files.  All are the same in every run over the same files, however these are split for reading.
    ``landed_at`` is null: plain files are not delivered again.

    A split does not know how many lines come before it.  So the lines are written once to the shared
    scratch folder, numbered within their split, and each split's lines are counted from there.  Only
    one row per split is then put in order in a single task.
    """
    parts = [spark.read.text(path).select(
        F.lit(i).alias("feed"), F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line")) for i, path in enumerate(paths, 1)]
    staged = f"{scratch_root(spark).rstrip('/')}/lines-{uuid.uuid4().hex}"
    reduce(DataFrame.unionAll, parts).write.parquet(staged)
    lines = spark.read.parquet(staged)
    key = ["feed", "file_name", "split"]
    splits = lines.groupBy(*key).agg(F.min("row").alias("first_row"), F.count("row").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.withColumn("before", earlier).withColumn(
        "before_file", F.min("before").over(Window.partitionBy("feed", "file_name")))
    line_id = F.col("before") + F.col("row") - F.col("first_row") + 1
    return lines.join(splits, key).select(
        line_id.alias("line_id"), F.concat(F.lit("feed_"), "feed").alias("source"), "file_name",
        (line_id - F.col("before_file")).cast("int").alias("line_no"), "line",
        F.lit(None).cast("timestamp").alias("landed_at"))


def read_stop_words(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """Distinct stop words exactly as delivered (no trimming, no case folding).

    ``text=True`` reads a plain file with one word per line.
    """
    words = (spark.read.text(path).select(F.col("value").alias("word")) if text
             else spark.read.schema(STOP_WORD_SCHEMA).parquet(path))
    return words.where(F.col("word").isNotNull()).distinct()
