"""Spelling variants against all pairs of words, on words made up for the tests."""

import random
from collections import Counter

import pytest

from quarrykit.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def variants(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, options in near.items():
        best = min(options, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def made_up_words(draw, many, alphabet="abé"):
    words = {"".join(draw.choices(alphabet, k=draw.randrange(6, 11))) for _ in range(many)}
    for w in list(words):
        at = draw.randrange(len(w) + 1)
        words.add(w[:at] + draw.choice(alphabet) + w[at + draw.randrange(2) :])
    return sorted(w for w in words if len(w) > 5)


@pytest.mark.parametrize("queries", [5000, 7])
def test_near_words_match_all_pairs(monkeypatch, queries):
    monkeypatch.setattr(spelling, "QUERIES", queries)
    words = made_up_words(random.Random(queries), 150) + ["x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499]
    want = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_apart(a, b)}
    assert len(want) > 200
    assert set(map(tuple, spelling.near_words(words).T.tolist())) == want
    assert spelling.near_words(["alone"]).shape == (2, 0)


@pytest.mark.parametrize("size", [40_000, 20])
def test_variants_match_all_pairs(spark, monkeypatch, size):
    """Also where words that share a half are dealt to several tasks."""
    monkeypatch.setattr(spelling, "INDEX", size)
    draw = random.Random(size)
    counts = {w: 5 ** draw.randrange(5) for w in made_up_words(draw, 200)}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == variants(counts)


def test_vocabulary_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 3)
    texts = [None, "", "Colour COLOUR colour-colour;colour", "Été été été", "ÉTÉ'étéÉtéé short", "q" * 50_000, "naïve1naïves " * 5]
    docs = spark.createDataFrame([(1, t, "x") for t in texts] * 2, "doc_id bigint, text string, word string")
    got = {r[0]: r[1] for r in spelling.vocabulary(docs).collect()}
    assert got == {"colour": 10, "naïves": 10}
    assert spelling.vocabulary(docs, 3, 1).count() == len(Counter(
        ["colour", "Été", "été", "ÉtÉ", "étéÉtéé", "short", "q", "naïve", "naïves"]))
    assert spelling.spelling_variants(spelling.vocabulary(docs.where("false"))).count() == 0
