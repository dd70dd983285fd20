"""Results stay whole and exact when one key holds a third of all rows."""

import collections
import datetime

import pytest

from quarrykit.operators import text
from quarrykit.sources.landing import LINE_SCHEMA, first_copies, landed_once


def test_hot_product_tfidf_matches_brute_force(spark):
    words = ["alpha", "beta", "gamma", "delta", "common"]
    records = []
    for i in range(600):
        doc = "hot" if i % 3 == 0 else f"d{i % 50}"
        body = " ".join(words[(i + k) % 4] for k in range(i % 5)) + " common"
        records.append((i, doc, body))
    df = spark.createDataFrame(records, "line_id bigint, doc_id string, text string")
    stop = spark.createDataFrame([("delta",)], "word string")
    tf = text.term_frequency(text.with_tokens(df), stop)
    weights = text.idf(text.document_frequency(tf), text.document_count(df))
    got = {(r["doc_id"], r["token"]): (r["tf"], r["tfidf"]) for r in text.tfidf(tf, weights).collect()}

    docs = collections.defaultdict(collections.Counter)
    for _, doc, body in records:
        docs[doc].update(t for t in body.lower().split() if t != "delta")
    n = len(docs)
    df_count = collections.Counter(t for c in docs.values() for t in c)
    want = {(d, t): (c, c * n / df_count[t]) for d, cnt in docs.items() for t, c in cnt.items()}
    assert set(got) == set(want)
    for k, (tf_v, w) in want.items():
        assert got[k][0] == tf_v and got[k][1] == pytest.approx(w)


def test_hot_copied_line_keeps_one_copy(spark):
    t0 = datetime.datetime(2026, 1, 1)
    rows = [(1000 + i, "f", 1, "same", t0 + datetime.timedelta(days=i % 7)) for i in range(300)]
    rows += [(i, "f", i + 2, f"line {i}", t0) for i in range(600)]
    table = spark.createDataFrame(rows, LINE_SCHEMA).repartition(8)
    for choose in (first_copies, landed_once):
        got = {r["line_no"]: r["line_id"] for r in choose(table).collect()}
        assert len(got) == 601
        assert got[1] == 1000  # earliest landing day 0, then the smallest id among them


def test_dedup_and_term_counts_combine_before_the_shuffle(spark):
    t0 = datetime.datetime(2026, 1, 1)
    lines = spark.createDataFrame([(1, "f", 1, "a", t0)], LINE_SCHEMA)
    plan = first_copies(lines)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    df = spark.createDataFrame([(1, "d", "x y")], "line_id bigint, doc_id string, text string")
    tf_plan = text.term_frequency(text.with_tokens(df))._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in tf_plan
