"""Matches between feeds, model selection and risk scores against plain restatements."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarrykit.operators import text
from quarrykit.plans import accounts, catalog, tracks


def cosine_matches(spark, folder, least=0.1):
    """Every market product against every shop product."""
    stop = {r[0] for r in catalog.stop_words(spark, folder).collect()}
    docs = defaultdict(Counter)
    for r in catalog.tokenize(spark, folder).collect():
        docs[r["source"], r["doc_id"]].update(t for t in r["tokens"] if t not in stop)
    seen = defaultdict(set)
    for (_, doc_id), tokens in docs.items():
        for t in tokens:
            seen[t].add(doc_id)
    unit = {}
    for key, tokens in docs.items():
        w = {t: n / len(seen[t]) for t, n in tokens.items()}
        length = math.sqrt(sum(v * v for v in w.values()))
        if w:
            unit[key] = {t: v / length for t, v in w.items()}
    shop_of = defaultdict(list)
    for (source, doc_id), w in unit.items():
        if source == "shop":
            for t, v in w.items():
                shop_of[t].append((doc_id, v))
    best = {}
    for (source, doc_id), w in unit.items():
        if source == "market":
            sums = defaultdict(float)
            for t, v in w.items():
                for other, u in shop_of[t]:
                    sums[other] += u * v
            found = min(((-round(s, 9), other) for other, s in sums.items()), default=None)
            if found and -found[0] >= least:
                best[doc_id] = (found[1], -found[0])
    return best


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_equal_those_of_all_pairs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = {r[0]: (r[1], r[2]) for r in catalog.catalog_match(spark, folder).collect()}
    want = cosine_matches(spark, folder)
    assert len(want) > 20 and got.keys() == want.keys()
    for doc_id, (other, similarity) in want.items():
        assert got[doc_id][1] == pytest.approx(similarity, abs=1e-8)
        assert got[doc_id][0] == other


def test_equal_texts_match_the_first_id(spark):
    rows = [("market", "m1", ["a", "b"]), ("market", "m2", ["b", "a"]), ("market", "m3", ["zz"]), ("market", "m4", []),
            ("shop", "s2", ["a", "b"]), ("shop", "s1", ["a", "b"]), ("shop", "s3", ["a", "c"])]
    records = spark.createDataFrame(rows, "source string, doc_id string, tokens array<string>")
    stop = spark.createDataFrame([], "word string")
    got = {r[0]: (r[1], round(r[2], 9)) for r in text.closest_documents(records, stop, "market", "shop").collect()}
    assert got == {"m1": ("s1", 1.0), "m2": ("s1", 1.0)}


def test_year_models_are_the_least_squares_ones(spark, sf0001):
    points = tracks.points_split(spark, sf0001).join(tracks.l2_normalize_points(spark, sf0001), "line_id").collect()
    x, y = np.array([r["features"] for r in points]), np.array([r["label"] for r in points])
    split = np.array([r["split"] for r in points])
    z = np.hstack([x, *[x[:, [i]] * x[:, i:] for i in range(12)]])
    train, want = split == "train", {}
    for degree, inputs in ((1, x), (2, z)):
        for penalty in (0.00001, 0.001, 0.1):
            # Ridge as plain least squares: the penalty becomes extra rows.
            extra = math.sqrt(penalty * train.sum()) * np.eye(inputs.shape[1])
            w = np.linalg.lstsq(np.vstack([inputs[train], extra]), np.append(y[train], np.zeros(len(extra))), rcond=None)[0]
            want[degree, penalty] = [math.sqrt(np.mean((y - inputs @ w)[split == s] ** 2)) for s in ("train", "validation", "test")]
    got = tracks.year_model_selection(spark, sf0001).collect()
    assert {(r[0], r[1]): r[2:5] for r in got} == {k: pytest.approx(v, rel=1e-6) for k, v in want.items()}
    assert [(r[0], r[1]) for r in got if r["chosen"]] == [min(want, key=lambda k: want[k][1])]


def test_risk_of_the_newest_export(spark, sf001):
    rows = accounts.payment_features(spark, sf001).count()
    got = accounts.account_risk_scoring(spark, sf001).collect()
    ids = [r["account_id"] for r in got]
    assert 0 < len(set(ids)) == len(ids) < rows
    assert all(0 <= r["risk"] <= 1 and r["prediction"] in (0.0, 1.0) for r in got)
    wrong = sum(r["prediction"] != r["label"] for r in got) / len(got)
    assert wrong <= sum(r["label"] == 1.0 for r in got) / len(got) + 0.05


def test_one_export_gives_no_scores(spark, tmp_path):
    """Made-up accounts of a single month."""
    line = ",".join(["1", "5", "1", "1", "1", "30", *["0"] * 6, *["10"] * 12, "0"])
    table = spark.createDataFrame([(1, "exports/accounts/2026-01-01/a.csv", 1, line)], "line_id bigint, file_name string, line_no int, line string")
    table.selectExpr("*", "timestamp'2026-01-02' as landed_at").write.parquet(os.path.join(tmp_path, "account_lines.parquet"))
    assert accounts.account_risk_scoring(spark, str(tmp_path)).count() == 0


def test_only_pairs_that_can_be_the_best_match_are_compared(spark):
    one = spark.createDataFrame([("m", "x", 0.6, 0.36), ("m", "y", 0.8, 1.0)], "one string, token string, a double, reach double")
    other = spark.createDataFrame(
        [("same", "x", 0.6, 0.36), ("same", "y", 0.8, 1.0), ("near", "y", 0.97, 1.0), ("far", "x", 0.5, 0.25)],
        "other string, token string, b double, reach double")
    pairs = text.likely_pairs(one, other, 0.1).collect()
    # "far" shares a token as well, but falls short of the others by more than what is not yet known.
    assert [tuple(r) for r in pairs] == [("m", "same")]
