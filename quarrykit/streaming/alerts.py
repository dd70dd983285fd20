"""Alerts on accounts that fall behind with their payments, raised as export files land.

A row that shows an account two or more months behind raises an alert, unless its export is
stale by the time it lands or an alert for about the same time is out already.  Of the rows of one
account and export only the first to land matters: it raises an alert or finds one that mutes the
others as well.

The alerts that can still mute a row are keyed state of the stream.  No row can be muted by an alert
once every export near its date is stale; the account is then forgotten.  State and output files follow
the stream's checkpoint, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarrykit.sources.accounts import account_rows, judge_account_lines
from quarrykit.streaming.jobs import landing_stream

#: Months behind from which an account is reported.
BEHIND = 2
#: An export that lands more days than this after its date is stale.
STALE_DAYS = 60
#: An alert mutes rows of the same account whose export is at most so many days older or newer.
MUTE_DAYS = 45
#: How far files may land out of order.
DISORDER = "7 days"

ALERT_SCHEMA = "account_id bigint, export_date date, line_id bigint, delay double"
DAY_MICROS = 86_400_000_000


def late_payers(lines: DataFrame) -> DataFrame:
    """Rows of accounts that are behind, from exports that are not stale.

    Rows without an export date or a landing time are left out.
    """
    day = F.unix_date("export_date")
    return (account_rows(judge_account_lines(lines), "landed_at")
            .where((F.col("delay_1") >= BEHIND)
                   & (F.unix_micros("landed_at") <= (day.cast("bigint") + STALE_DAYS) * DAY_MICROS))
            .select("account_id", "landed_at", "line_id", day.alias("day"), F.col("delay_1").alias("delay")))


def raise_alerts(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The alerts that new rows of one account raise, given the days of those still in force."""
    if state.hasTimedOut:
        state.remove()
        return
    first = {}
    for batch in batches:
        for landed, line_id, day, delay in zip(batch["landed_at"], batch["line_id"], batch["day"], batch["delay"], strict=True):
            first[day] = min(first.get(day, (landed, line_id, delay)), (landed, line_id, delay))
    in_force = list(state.get[0]) if state.exists else []
    alerts = []
    for day, (_, line_id, delay) in sorted(first.items(), key=lambda x: x[1]):
        if all(abs(day - other) > MUTE_DAYS for other in in_force):
            in_force.append(day)
            alerts.append((key[0], day, line_id, delay))
    # What lands from here on is newer than the watermark, and stale if its export is too old for that.
    now = state.getCurrentWatermarkMs() * 1000 // DAY_MICROS
    in_force = [int(day) for day in in_force if day + MUTE_DAYS + STALE_DAYS >= now]
    if in_force:
        state.update((in_force,))
        state.setTimeoutTimestamp((max(in_force) + MUTE_DAYS + STALE_DAYS + 1) * DAY_MICROS // 1000)
    elif state.exists:
        state.remove()
    yield pd.DataFrame(alerts, columns=["account_id", "day", "line_id", "delay"])


def delay_alerts(lines: DataFrame) -> DataFrame:
    """The alerts of a stream of account lines, in the order in which these land."""
    found = (late_payers(lines).withWatermark("landed_at", DISORDER).groupBy("account_id")
             .applyInPandasWithState(raise_alerts, "account_id bigint, day int, line_id bigint, delay double",
                                     "days array<int>", "append", GroupStateTimeout.EventTimeTimeout))
    return found.select("account_id", F.date_from_unix_date("day").alias("export_date"), "line_id", "delay")


class DelayAlerts:
    """Appends alerts to a table under ``root`` while account exports land."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def start(self, landing_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Process what has landed since the last start, then stop."""
        lines = landing_stream(self.spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
        return (delay_alerts(lines).writeStream.outputMode("append").format("parquet")
                .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True)
                .start(f"{self.root}/alerts"))

    def alerts(self) -> DataFrame:
        return self.spark.read.schema(ALERT_SCHEMA).parquet(f"{self.root}/alerts")
