"""Column expressions that validate and split raw text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number with spaces around it: optional sign, digits, optional
# fraction, optional exponent.  Spark's own string-to-double cast is laxer (it takes
# "1.5d", hex floats, "Infinity"), so fields are matched against this before casting.
SPACED_DECIMAL = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"

# A decimal integer, as used for account ids.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# One CSV field: a quoted field runs to its closing quote (two quotes inside
# stand for one); any other field is taken as written up to the next comma.
# Possessive runs keep Java's regex engine from recursing once per character.
CSV_FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*+)(?=,|$)'
QUOTED_FIELD_PATTERN = r'^"(?:[^"]++|"")*+"\z'


def strip_spaces(col: Column) -> Column:
    """Remove surrounding space characters (not other whitespace)."""
    return F.btrim(col, F.lit(" "))


def is_blank(line: Column) -> Column:
    """True for a null line or a line of spaces only."""
    return line.isNull() | (strip_spaces(line) == F.lit(""))


def decimal_fields_pattern(n_leading_free: int, n_numbers: int) -> str:
    """Whole-line pattern: ``n_leading_free`` arbitrary fields, then
    ``n_numbers`` comma-separated decimal fields (spaces allowed around them).

    Checking a line against one pattern is far cheaper than validating every
    field with its own expression.
    """
    free = ",".join(["[^,]*"] * n_leading_free)
    numbers = ",".join([f"(?:{SPACED_DECIMAL})"] * n_numbers)
    return "^" + ",".join(p for p in (free, numbers) if p) + r"\z"


def doubles(fields: Column) -> Column:
    """An array of decimal fields as numbers; null if one is none."""
    return fields.try_cast("array<double>")


def finite_line(line: Column, fields: Column) -> Column:
    """True when no field of a line of decimal numbers overflows to infinity.

    Only an exponent or hundreds of digits can do that, so few lines are looked at number by number.
    """
    short = ~F.contains(line, F.lit("e")) & ~F.contains(line, F.lit("E")) & (F.length(line) < 300)
    return short | F.forall(doubles(fields), lambda v: F.abs(v) < F.lit(float("inf")))


def integer_bigint(field: Column) -> Column:
    """The field as a bigint when it is a decimal integer in range, else null."""
    text = strip_spaces(field)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def comma_fields(line: Column) -> Column:
    """Split on every comma, keeping empty and trailing fields."""
    return F.split(line, ",", -1)


def csv_fields(line: Column) -> Column:
    """Split one CSV record into raw fields, quotes still attached."""
    return F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1)


def csv_unquote(field: Column) -> Column:
    """Value of a raw CSV field: a well-formed quoted field loses its quotes
    and ``""`` becomes ``"``; any other field is kept as written."""
    inner = F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0)))
    return F.when(field.rlike(QUOTED_FIELD_PATTERN),
                  F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def path_date(file_name: Column) -> Column:
    """The export date directory of ``exports/<feed>/<yyyy-mm-dd>/<name>.csv``."""
    text = F.regexp_extract(file_name, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")
