"""Payment features of credit-card accounts and the current per-account table.

Delay is the mean of absolute delays, bill the absolute value of the mean bill
and paid the mean payment, each over the six months of one export line.  The
current table keeps, per account, the line of the latest export date (ties
to the larger line_id), so a late file from an older export never wins over a
newer one.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRS = [f"attr_{i}" for i in range(1, 5)]
FEATURE_COLUMNS = ATTRS + ["delay", "bill", "paid"]
TABLE_COLUMNS = ["account_id", "export_date", "line_id"] + FEATURE_COLUMNS + ["label"]


def _mean6(cols):
    return reduce(add, cols) / F.lit(6.0)


def payment_features(rows: DataFrame, *also: str) -> DataFrame:
    """Per account line: attributes, derived delay, bill and paid, the label, and the columns ``also``."""
    delay = _mean6([F.abs(F.col(f"delay_{i}")) for i in range(1, 7)])
    bill = F.abs(_mean6([F.col(f"bill_{i}") for i in range(1, 7)]))
    paid = _mean6([F.col(f"paid_{i}") for i in range(1, 7)])
    return rows.select("line_id", "account_id", "export_date", *ATTRS,
                       delay.alias("delay"), bill.alias("bill"), paid.alias("paid"), "label", *also)


def latest_per_account(features: DataFrame, *per: str) -> DataFrame:
    """One row per account (and ``per``): the latest export wins, ties to the larger line_id.

    A grouped ``max`` over a struct that leads with the ordering fields picks
    the winner in one aggregate, combined map-side before the shuffle.
    """
    payload = FEATURE_COLUMNS + ["label"]
    best = F.max(F.struct("export_date", "line_id", *payload)).alias("w")
    return (features.groupBy("account_id", *per).agg(best)
            .select("account_id", *[F.col(f"w.{c}").alias(c)
                                    for c in ["export_date", "line_id"] + payload]))


def upsert_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming feature rows into a current table with the same winner rule.

    New accounts are inserted; an existing account is replaced only by a row
    with a later export date, or the same date and a larger line_id.
    """
    cols = TABLE_COLUMNS
    return latest_per_account(current.select(*cols).unionByName(incoming.select(*cols)))
