"""Year-labelled audio feature lines: ``year,f1,...,f12``.

A kept landed line is a point when it splits on commas into exactly 13 fields
and every field, without surrounding spaces, is a finite decimal number.
Other lines get the first rejection reason that applies: ``empty``,
``header``, ``field_count`` or ``not_numeric``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrykit.functions.parsing import (comma_fields, decimal_fields_pattern, doubles, finite_line,
                                         is_blank, strip_spaces)

N_FEATURES = 12
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]


def judge_track_lines(kept: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Add ``outcome``: 'accepted' or a reason.

    A point is a label followed by exactly ``n_features`` numbers.  One pattern settles that for a
    whole line, so the reasons are looked into only where it fails.
    """
    width, line = n_features + 1, F.col("line")
    fields = comma_fields(line)
    outcome = (F.when(line.rlike(decimal_fields_pattern(0, width)) & finite_line(line, fields), F.lit("accepted"))
               .when(is_blank(line), F.lit("empty"))
               .when(F.lower(strip_spaces(F.get(fields, 0))) == F.lit("year"), F.lit("header"))
               .when(F.size(fields) != width, F.lit("field_count"))
               .otherwise(F.lit("not_numeric")))
    return kept.withColumn("outcome", outcome)


def track_points(judged: DataFrame) -> DataFrame:
    """Typed points: line_id, file_name, line_no, label, features."""
    values = judged.where(F.col("outcome") == "accepted").select(
        "line_id", "file_name", "line_no", doubles(comma_fields(F.col("line"))).alias("values"))
    return values.select("line_id", "file_name", "line_no", F.get("values", F.lit(0)).alias("label"),
                         F.slice("values", 2, F.size("values") - 1).alias("features"))


def track_quarantine(judged: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return (judged.where(F.col("outcome") != "accepted")
            .withColumnRenamed("outcome", "reason").select(*QUARANTINE_COLUMNS))
