"""Spans of text found by patterns: (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Span = tuple[str, int, int]

FOUND = T.StructType([
    T.StructField("base", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType())]))),
    T.StructField("added", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType())]))),
])


def in_order(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def joined(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def digest(found: Column, kinds: Sequence[str]) -> dict[str, Column]:
    """Counts and digests of a ``FOUND`` column, whose lists are in order.

    ``n_<kind>`` and ``base_sha256`` cover the base spans, ``spans`` all of them.
    """
    rank = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(i))])
    every = F.array_sort(
        F.transform(F.array_union(found["base"], found["added"]), lambda s: F.struct(
            s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"),
            s["kind"].alias("kind"))))
    kind = F.transform(found["base"], lambda s: s["kind"])
    return {
        **{f"n_{k}": (F.size(kind) - F.size(F.array_remove(kind, k))).cast("bigint") for k in kinds},
        "base_sha256": F.sha2(joined(found["base"]), 256),
        "spans": joined(every),
    }


def finder(find: Callable[[str], tuple[list[Span], list[Span]]]):
    """A column function that applies ``find`` to whole texts; a null is an empty text."""

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        base, added = [], []
        for text in texts:
            b, a = find(text or "")
            base.append(b)
            added.append(a)
        return pd.DataFrame({"base": base, "added": added})

    return found
