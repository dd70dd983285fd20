"""Histories, link weights, eras and rankings against plain restatements; all rows are made up."""

import datetime
import itertools
import math
import random

import numpy as np
import pytest

from quarrykit.operators import eras, history, linkage
from quarrykit.operators.accounts import FEATURE_COLUMNS
from quarrykit.plans import accounts, catalog, tracks


def test_late_and_older_exports_change_only_later_dates(spark):
    day = datetime.date
    rows = [(1, day(2026, 1, 1), 5, datetime.datetime(2026, 1, 20)),
            (1, day(2026, 3, 1), 7, datetime.datetime(2026, 4, 1)),   # lands at the very start of April
            (1, day(2026, 2, 1), 9, datetime.datetime(2026, 4, 2)),   # older than the one before
            (2, day(2026, 1, 1), 3, datetime.datetime(2026, 2, 1)),
            (2, day(2026, 1, 1), 4, datetime.datetime(2026, 2, 3)),   # a tie goes to the larger id
            (3, day(2026, 1, 1), 1, datetime.datetime(2026, 9, 1))]   # too late for every date
    rows = [(a, e, i, t, *[float(i)] * (len(FEATURE_COLUMNS) + 1)) for a, e, i, t in rows]
    table = spark.createDataFrame(rows, "account_id bigint, export_date date, line_id bigint, landed_at timestamp, "
                                  + ", ".join(f"{c} double" for c in [*FEATURE_COLUMNS, "label"]))
    dates = [day(2026, m, 1) for m in (2, 3, 4, 5)]
    got = {(r["account_id"], r["as_of"].month): r["line_id"] for r in history.as_of(table, dates).collect()}
    want = {}
    for account, d in itertools.product((1, 2, 3), dates):
        seen = [r for r in rows if r[0] == account and r[3] < datetime.datetime(d.year, d.month, d.day)]
        if seen:
            want[account, d.month] = max((r[1], r[2]) for r in seen)[1]
    assert got == want == {(1, 2): 5, (1, 3): 5, (1, 4): 5, (1, 5): 7, (2, 3): 4, (2, 4): 4, (2, 5): 4}


def plain_link_model(shop, market, fields):
    """All pairs, one by one."""
    agree = np.array([[bool(a[f]) and a[f] == b[f] for f in fields] for a in shop for b in market])
    u, p, m = agree.mean(0), 1 / len(shop), np.full(len(fields), 0.9)
    for _ in range(100):
        a, b = p * np.where(agree, m, 1 - m).prod(1), (1 - p) * np.where(agree, u, 1 - u).prod(1)
        r = a / (a + b)
        p, m = r.mean(), (r[:, None] * agree).sum(0) / r.sum()
    return {f: (x, y, math.log2(x / y) if x and y else None) for f, x, y in zip(fields, m, u, strict=True)}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_link_weights_match_all_pairs(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = [r.asDict() for r in catalog.product_fields(catalog.judged_lines(spark, data)).collect()]
    shop, market = ([r for r in rows if r["source"] == s] for s in catalog.SOURCES)
    want = plain_link_model(shop, market, catalog.LINK_FIELDS)
    got = {r[0]: r[1:] for r in catalog.catalog_link_model(spark, data).collect()}
    assert set(got) == set(want)
    for field, values in want.items():
        assert [v is None for v in got[field]] == [v is None for v in values]
        assert [v or 0 for v in got[field]] == pytest.approx([v or 0 for v in values], rel=1e-6)


def test_patterns_of_agreement_are_counted_without_pairs(spark):
    draw = random.Random(2)
    rows = [(draw.choice("sm"), *draw.choices(["x", "y", "", None], k=3)) for _ in range(60)]
    table = spark.createDataFrame(rows, "source string, a string, b string, c string")
    got = linkage.agreement_counts(table, ["a", "b", "c"], "s", "m")
    want = dict.fromkeys(itertools.product((False, True), repeat=3), 0)
    for x, y in itertools.product(rows, rows):
        if (x[0], y[0]) == ("s", "m"):
            want[tuple(bool(v) and v == w for v, w in zip(x[1:], y[1:], strict=True))] += 1
    assert got == want
    assert sum(linkage.agreement_counts(table.where("false"), ["a"], "s", "m").values()) == 0


def test_eras_match_all_divisions(spark, sf0001):
    draw = np.random.default_rng(8)
    rows = [(float(1990 + y), draw.normal(y // 3, 1, 2).tolist()) for y in range(9) for _ in range(1 + y % 4)]
    table = spark.createDataFrame(rows, "label double, features array<double>")

    def cost(cuts):
        total = 0
        for a, b in itertools.pairwise(cuts):
            x = np.array([f for y, f in rows if a <= y - 1990 < b])
            total += ((x - x.mean(0)) ** 2).sum()
        return total

    best = min(((0, *c, 9) for c in itertools.combinations(range(1, 9), 3)), key=cost)
    got = eras.best_division(eras.year_sums(table, 2), 4)
    assert [(r[1], r[2]) for r in got] == [(1990.0 + a, 1990.0 + b - 1) for a, b in itertools.pairwise(best)]
    assert sum(r[3] for r in got) == len(rows)
    assert [r[:3] for r in eras.best_division(eras.year_sums(table.where("label < 1992"), 2), 5)] == [
        (1, 1990.0, 1990.0), (2, 1991.0, 1991.0)]
    assert eras.best_division([], 5) == []
    whole = tracks.year_change_points(spark, sf0001).collect()
    assert [r["era"] for r in whole] == [1, 2, 3, 4, 5]
    assert sum(r["n_points"] for r in whole) == tracks.points(spark, sf0001).count()


def plain_ranking(rows):
    good = [r for _, label, r in rows if label == 1]
    bad = [r for _, label, r in rows if label != 1]
    auc = sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad)) if good and bad else None
    return {(i, 1 + sum(x > r for _, _, x in rows), sum(x >= r for x in good) / len(good) if good else None, auc)
            for i, _, r in rows}


def rounded(rows):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}


def test_ranked_accounts_of_the_newest_export(spark, sf0001):
    rows = accounts.risk_ranking_quality(spark, sf0001).collect()
    assert rounded((r[0], *r[3:]) for r in rows) == rounded(plain_ranking([tuple(r[:3]) for r in rows]))
