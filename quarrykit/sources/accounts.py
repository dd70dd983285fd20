"""Monthly credit-card account exports: 25 comma-separated fields.

Field 0 is the account id, 1 is never read, 2-5 are attributes, 6-11 payment
delays, 12-17 bill amounts, 18-23 payments and 24 the default label.  Null or
blank lines and lines whose first field is exactly '', 'ID' or 'X1' are header
or filler lines and are skipped; other lines are rejected with
``field_count``, ``bad_id`` or ``not_numeric`` when malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrykit.functions.parsing import (comma_fields, decimal_fields_pattern, doubles, finite_line,
                                         integer_bigint, is_blank, path_date)

N_FIELDS = 25
VALUE_COLUMNS = ([f"attr_{i}" for i in range(1, 5)] + [f"delay_{i}" for i in range(1, 7)]
                 + [f"bill_{i}" for i in range(1, 7)] + [f"paid_{i}" for i in range(1, 7)]
                 + ["label"])
ACCOUNT_COLUMNS = ["line_id", "file_name", "line_no", "export_date", "account_id"] + VALUE_COLUMNS
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]
SKIPPED_FIRST_FIELDS = ["", "ID", "X1"]


def judge_account_lines(kept: DataFrame) -> DataFrame:
    """Add ``outcome``: 'accepted', 'skipped' or a reason.

    One pattern settles for a whole line whether its numbers are right; the reasons are looked into
    only where it fails.
    """
    line = F.col("line")
    fields = comma_fields(line)
    has_id = integer_bigint(F.get(fields, 0)).isNotNull()
    numbers = F.slice(fields, 3, N_FIELDS - 2)
    numeric = line.rlike(decimal_fields_pattern(2, N_FIELDS - 2)) & finite_line(line, numbers)
    outcome = (F.when(numeric & has_id, F.lit("accepted"))
               .when(is_blank(line) | F.get(fields, 0).isin(SKIPPED_FIRST_FIELDS), F.lit("skipped"))
               .when(F.size(fields) != N_FIELDS, F.lit("field_count"))
               .when(~has_id, F.lit("bad_id"))
               .otherwise(F.lit("not_numeric")))
    return kept.withColumn("outcome", outcome)


def account_rows(judged: DataFrame, *also: str) -> DataFrame:
    """Typed account rows, one per accepted line, with the columns of ``judged`` named in ``also``."""
    fields = comma_fields(F.col("line"))
    values = judged.where(F.col("outcome") == "accepted").select(
        "line_id", "file_name", "line_no", *also, path_date(F.col("file_name")).alias("export_date"),
        integer_bigint(F.get(fields, 0)).alias("account_id"), doubles(F.slice(fields, 3, N_FIELDS - 2)).alias("values"))
    return values.select(*[c for c in ACCOUNT_COLUMNS if c not in VALUE_COLUMNS], *also,
                         *[F.get("values", F.lit(i)).alias(name) for i, name in enumerate(VALUE_COLUMNS)])


def account_quarantine(judged: DataFrame) -> DataFrame:
    """Rejected lines with their reason (skipped header lines are not rejects)."""
    return (judged.where(~F.col("outcome").isin("accepted", "skipped"))
            .withColumnRenamed("outcome", "reason").select(*QUARANTINE_COLUMNS))
