"""Ways to handle groups of rows that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one row in so many; there are fewer such keys than that.
SHARE = 1000


def meetings(rows: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """The rows with a column ``part``: any two rows of a key meet in a part of at most about ``limit`` rows.

    A key of few rows has one part.  A larger one is dealt to blocks of half the limit by the hash of
    ``member``, and each pair of blocks is a part.
    """
    blocks = F.ceil(F.col("members") * 2 / limit)
    large = (rows.groupBy(F.col(key).alias("large")).agg(F.count("*").alias("members"))
             .where(F.col("members") > limit).select("large", blocks.alias("blocks")))
    own = F.pmod(F.xxhash64(member), F.col("blocks"))
    part = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda i: F.least(i, own) * F.col("blocks") + F.greatest(i, own))
    return (rows.join(large, F.col(key) == F.col("large"), "left")
            .withColumn("part", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(part)))
            .drop("large", "blocks"))


def look_up(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Join each row with the row of ``table`` that has its key; rows without one are left out.

    ``table`` holds every key once, with the number of rows that have it in column ``count``.  Frequent
    keys, fewer than ``SHARE``, are broadcast; only the others are shuffled.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) > total / SHARE
    common, others = table.where(frequent).drop(count), table.where(~frequent).drop(count)
    rest = rows.join(F.broadcast(common.select(key)), key, "left_anti")
    return rows.join(F.broadcast(common), key).unionByName(rest.join(others, key))
