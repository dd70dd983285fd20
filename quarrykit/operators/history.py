"""What was known when: states of accounts and products over time, from exports that land late."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarrykit.operators.accounts import TABLE_COLUMNS


def as_of(features: DataFrame, dates: list[datetime.date]) -> DataFrame:
    """Each account's current row at the start (00:00 UTC) of every date.

    ``features`` has the columns of the feature table and ``landed_at``.  A row counts from the moment it
    landed; of those that had landed, the latest export wins, then the larger line_id.  An account has no
    row before its first one landed.

    Rows that landed between the same two dates are combined before the shuffle, so an account never
    has more rows than there are dates.  Each of its rows then serves all dates up to its successor's.
    """
    dates = sorted(dates)
    epoch = datetime.date(1970, 1, 1)
    landed = F.unix_micros("landed_at")
    # How many dates had begun when the row landed: the number of the first one that knows it.
    known = sum((F.when(landed >= (d - epoch).days * 86_400_000_000, 1).otherwise(0) for d in dates), F.lit(0))
    news = (features.withColumn("known", known).where(F.col("known") < len(dates))
            .groupBy("account_id", "known").agg(F.max(F.struct(*TABLE_COLUMNS[1:])).alias("best")))
    by_date = Window.partitionBy("account_id").orderBy("known")
    until = F.coalesce(F.lead("known").over(by_date), F.lit(len(dates))) - 1
    so_far = F.max("best").over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    date = F.get(F.array(*[F.lit(d) for d in dates]), F.col("at"))
    return (news.select("account_id", "known", until.alias("until"), so_far.alias("best"))
            .withColumn("at", F.explode(F.sequence("known", "until")))
            .select(date.alias("as_of"), "account_id", *[F.col(f"best.{c}").alias(c) for c in TABLE_COLUMNS[1:]]))


def delay_moves(rows: DataFrame) -> DataFrame:
    """How often accounts move from one payment-delay state to another between adjacent months.

    Each typed account row states six months; the latest export of a month's state counts, then the
    larger line_id.  A month without a state parts the history.  ``share`` is relative to all moves from
    the same state.
    """
    month = F.year("export_date") * 12 + F.month("export_date")
    stated = rows.where(F.col("export_date").isNotNull()).select(
        "account_id", "export_date", "line_id", month.alias("export_month"),
        F.posexplode(F.array(*[f"delay_{k}" for k in range(1, 7)])).alias("back", "delay"))
    states = (stated.groupBy("account_id", (F.col("export_month") - F.col("back") - 1).alias("month"))
              .agg(F.max(F.struct("export_date", "line_id", "delay"))["delay"].alias("delay")))
    by_month = Window.partitionBy("account_id").orderBy("month")
    moves = (states.select("month", F.lead("month").over(by_month).alias("next"),
                           F.col("delay").alias("from_delay"), F.lead("delay").over(by_month).alias("to_delay"))
             .where("next = month + 1").groupBy("from_delay", "to_delay").agg(F.count(F.lit(1)).alias("n_moves")))
    return moves.withColumn("share", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_delay")))


def text_versions(records: DataFrame) -> DataFrame:
    """The successive texts of every product, each with the dates from which and until which it was valid.

    Expects source, doc_id, text, export_date and line_id.  Of several records for one export date the
    largest line_id counts.  A text that returns after another is a new version; the last is still valid.
    """
    daily = (records.where(F.col("export_date").isNotNull()).groupBy("source", "doc_id", "export_date")
             .agg(F.max(F.struct("line_id", "text"))["text"].alias("text")))
    by_date = Window.partitionBy("source", "doc_id").orderBy("export_date")
    changed = ~F.lag("text").over(by_date).eqNullSafe(F.col("text")) | (F.row_number().over(by_date) == 1)
    return daily.withColumn("changed", changed).where("changed").select(
        "source", "doc_id", F.row_number().over(by_date).alias("version"), "text",
        F.col("export_date").alias("valid_from"), F.lead("export_date").over(by_date).alias("valid_to"))
