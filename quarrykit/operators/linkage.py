"""How much the agreement of single fields says about two records being the same product."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def agreement_counts(records: DataFrame, fields: list[str], of: str, among: str) -> dict[tuple[bool, ...], int]:
    """Number of pairs (a record of source ``of``, one of ``among``) for each pattern of agreeing fields.

    Null and empty fields agree with nothing.  No pair is ever formed: records are counted by the values
    of each set of fields, the products of the two sources' counts add up to the pairs that agree at
    least there, and taking turns adding and subtracting leaves those that agree nowhere else.
    """
    subsets = [s for n in range(1, len(fields) + 1) for s in combinations(range(len(fields)), n)]
    filled = [F.nullif(F.col(f), F.lit("")) for f in fields]
    keys = F.array(*[F.when(sum((filled[i].isNull().cast("int") for i in s), F.lit(0)) == 0,
                            F.struct(F.lit(k).alias("subset"), F.array(*[filled[i] for i in s]).alias("values")))
                     for k, s in enumerate(subsets)])
    one, other = (F.count_if(F.col("source") == s).cast("decimal(19,0)") for s in (of, among))
    met = (records.select("source", F.explode(keys).alias("key")).where("key is not null")
           .groupBy("key.subset", "key.values").agg(one.alias("one"), other.alias("other"))
           .groupBy("subset").agg(F.sum(F.col("one") * F.col("other")).alias("pairs")))
    at_least = {frozenset(subsets[r["subset"]]): int(r["pairs"]) for r in met.collect()}
    sizes = records.agg(*[F.count_if(F.col("source") == s) for s in (of, among)]).first()
    at_least[frozenset()] = sizes[0] * sizes[1]
    return {tuple(i in s for i in range(len(fields))): sum(
        (-1) ** (len(more) - len(s)) * n for more, n in at_least.items() if more >= s)
        for s in map(frozenset, [(), *subsets])}


def match_weights(counts: dict[tuple[bool, ...], int], chance: float, start: float = 0.9, rounds: int = 100
                  ) -> list[tuple[float, float]]:
    """For each field m and u, the shares of matching and of all pairs that agree in it.

    Expectation-maximisation without labels: ``chance`` is the first guess of the share of pairs that
    match, ``start`` that of every m.  Fields are taken as independent of each other.
    """
    agree = np.array(list(counts), bool)
    n = np.array(list(counts.values()), float)
    u = (n @ agree) / n.sum()
    p, m = chance, np.full(agree.shape[1], start)
    for _ in range(rounds):
        match = p * np.where(agree, m, 1 - m).prod(1)
        other = (1 - p) * np.where(agree, u, 1 - u).prod(1)
        both = match + other
        r = n * np.divide(match, both, out=np.zeros_like(both), where=both > 0)
        if not r.sum():
            break
        p, m = r.sum() / n.sum(), (r @ agree) / r.sum()
    return list(zip(m.tolist(), u.tolist(), strict=True))
