"""SimHash near duplicates against all pairs, on rows made up for the tests."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarrykit.llm import fingerprints
from quarrykit.llm.groups import look_up


def plain_fingerprint(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(w[k : k + 4]) for k in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64(s, 42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values):
    """Smallest reachable item of each, by trying all pairs until nothing changes."""
    least, changed = {k: k for k in values}, True
    while changed:
        changed = False
        for a, x in values.items():
            for b, y in values.items():
                if (x ^ y).bit_count() <= 4 and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def near(draw, centre, flips):
    for bit in draw.integers(0, 64, flips):
        centre ^= 1 << int(bit)
    return centre


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \t", "A b", "a  B", "É x y z É x y z", "one two three four five six", "q " * 70_000]
    assert [fingerprints.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    # Spark's own hash is the same function.
    own = spark.sql("select xxhash64('a b')").first()[0]
    assert fingerprints.fingerprint("A b") == own % 2**64


@pytest.mark.parametrize("limit", [200_000, 8])
def test_links_match_all_pairs(spark, monkeypatch, limit):
    """Also where every top node is dealt to several parts."""
    monkeypatch.setattr(fingerprints, "NODE", limit)
    monkeypatch.setattr(fingerprints, "PAIRS", 50)
    draw = np.random.default_rng(limit)
    values = [int(v) for v in draw.integers(0, 2**63, 40)]
    values += [near(draw, values[k % 5], k % 7) for k in range(120)] + [0, 2**64 - 1, 15, 31]
    values = sorted({v - 2**64 if v >> 63 else v for v in values})
    links = fingerprints.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    got = fingerprints.components(links).collect()
    want = components({v: v % 2**64 for v in values})
    assert {v: v for v in values} | {r[0]: r[1] for r in got} == want


def test_near_copies_share_a_component(spark):
    text = " ".join(f"w{k}" for k in range(400))
    rows = [(5, text), (3, text.upper()), (9, f"{text} end"), (None, text), (7, None), (7, ""), (8, "other words"), (None, "alone")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id bigint, text string, fingerprint string, n string")
    got = fingerprints.simhash_duplicates(docs)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted((r[0] or 0, r[1], r[2] or 0) for r in got.collect()) == sorted(
        (i or 0, f"{plain_fingerprint(t):016x}", {5: 3, 9: 3, None: 3 if t == text else 0}.get(i, i)) for i, t in rows)
    assert fingerprints.simhash_duplicates(docs.where("false")).count() == 0


def test_report_covers_the_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    values = {r[0]: plain_fingerprint(r[1]) for r in docs}
    least = components(values)
    got = {tuple(r) for r in fingerprints.simhash_report(spark, sf0001).collect()}
    assert got == {(i, f"{v:016x}", least[i]) for i, v in values.items()}


def test_frequent_keys_are_looked_up_too(spark):
    rows = spark.range(3000).select((F.col("id") % 1500 * (F.col("id") % 2)).alias("k"), "id")
    table = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    assert look_up(rows, table, "k", "n").count() == 3000
