"""Tokenizers expressed as built-in Spark string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: ASCII letters, digits and underscore.
ASCII_WORD = r"[A-Za-z0-9_]+"
# Word characters: Unicode letters, marks, decimal digits and connector
# punctuation (the Unicode notion of a word character).
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}\p{Pc}]+"


def tokenize(text: Column, unicode: bool = False) -> Column:
    """Lower-case the text and return its maximal runs of word characters.

    This equals cutting the text at every non-word character and dropping the
    empty pieces, and is several times faster than a regex split.  Order and
    repeats are kept; a null text gives an empty array.
    """
    pattern = UNICODE_WORD if unicode else ASCII_WORD
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)
