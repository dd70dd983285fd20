"""Product catalog lines ``id,title,description,manufacturer,price``.

Two parsers are offered:

* the CSV parser (default): quote-aware, one record per line with exactly five
  fields, a non-empty id and title, and an id other than ``id``;
* the greedy parser: strip every double quote, then match
  ``^(.+),(.+),(.*),(.*),(.*)`` greedily, so a quoted comma shifts the
  fields.  It gives the records of catalogs built with that rule.

Both emit ``doc_id`` and ``text`` = title, description and manufacturer joined
by single spaces; the price is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrykit.functions.parsing import csv_fields, csv_unquote, is_blank, strip_spaces

RECORD_COLUMNS = ["line_id", "source", "file_name", "line_no", "doc_id", "text"]
QUARANTINE_COLUMNS = ["line_id", "source", "file_name", "line_no", "line", "reason"]
GREEDY_PATTERN = r"(?s)^(.+),(.+),(.*),(.*),(.*)"


def judge_catalog_lines(kept: DataFrame) -> DataFrame:
    """Add ``outcome`` ('accepted' or a reason), ``doc_id`` and ``text``.

    The fields are exploded as one row of one, which keeps Spark from cutting the line anew for each use.
    """
    f = F.col("_f")
    doc_id = csv_unquote(F.get(f, 0))
    title = csv_unquote(F.get(f, 1))
    outcome = (F.when(is_blank(F.col("line")), F.lit("empty"))
               .when(F.size(f) != 5, F.lit("field_count"))
               .when(doc_id == F.lit("id"), F.lit("header"))
               .when(doc_id == F.lit(""), F.lit("no_id"))
               .when(title == F.lit(""), F.lit("no_title"))
               .otherwise(F.lit("accepted")))
    text = F.concat_ws(" ", title, csv_unquote(F.get(f, 2)), csv_unquote(F.get(f, 3)))
    return (kept.withColumn("_f", F.explode(F.array(csv_fields(F.col("line")))))
            .withColumn("outcome", outcome)
            .withColumn("doc_id", doc_id)
            .withColumn("text", text)
            .drop("_f"))


def catalog_records(judged: DataFrame) -> DataFrame:
    """Product records: line_id, source, file_name, line_no, doc_id, text."""
    return judged.where(F.col("outcome") == "accepted").select(*RECORD_COLUMNS)


def product_fields(judged: DataFrame) -> DataFrame:
    """Source, code, manufacturer and price of each record, lower-cased and without outer spaces.

    The code is the last word of the title.
    """
    fields = judged.where(F.col("outcome") == "accepted").select(
        "line_id", "source", F.explode(F.array(csv_fields(F.col("line")))).alias("f"))
    title, maker, price = (F.lower(strip_spaces(csv_unquote(F.get("f", F.lit(i))))) for i in (1, 3, 4))
    return fields.select("line_id", "source", F.substring_index(title, " ", -1).alias("code"),
                         maker.alias("manufacturer"), price.alias("price"))


def catalog_quarantine(judged: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return (judged.where(F.col("outcome") != "accepted")
            .withColumnRenamed("outcome", "reason").select(*QUARANTINE_COLUMNS))


def greedy_records(kept: DataFrame) -> DataFrame:
    """Records by the quote-stripping, greedy-regex parser."""
    stripped = F.replace(F.col("line"), F.lit('"'), F.lit(""))
    group = [F.regexp_extract(F.col("_s"), GREEDY_PATTERN, i) for i in range(1, 5)]
    return (kept.withColumn("_s", stripped)
            .where(F.col("_s").isNotNull() & F.col("_s").rlike(GREEDY_PATTERN))
            .withColumn("doc_id", group[0])
            .where(F.col("doc_id") != F.lit("id"))
            .select("line_id", "source", "doc_id",
                    F.concat_ws(" ", group[1], group[2], group[3]).alias("text")))
