"""Runs of repeated words against trying every start and period, on texts made up for the tests."""

import hashlib
import random

import numpy as np

from quarrykit.llm import repetitions


def plain_runs(words):
    """Every (start, length, period), by comparing words one by one."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                # A longer period of the same stretch is a multiple.
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    draw = random.Random(1)
    for _ in range(300):
        words = draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.randrange(60))
        for _ in range(draw.randrange(3)):
            loop = draw.choices("abc", k=draw.randrange(1, 12))
            words[len(words) // 2 : len(words) // 2] = (loop * 9)[: draw.randrange(1, 9 * len(loop))]
        yield " ".join(words)


def test_runs_match_all_starts_and_periods(spark, monkeypatch):
    odd = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "É É É É\tÉ É", "b " * 5000, "x " * 3 + "x x x y"]
    texts = [*odd, *made_up_texts()]
    rows = [(None if i % 50 == 3 else i % 200, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = docs.select("text", repetitions.repeats("text").alias("found")).select("text", "found.*").distinct().collect()
    assert len(found) == len(set(texts))
    for text, runs, collapsed in found:
        words = (text or "").split()
        want = plain_runs(words) if len(words) < 5000 else [(0, 5000, 1)]
        assert [tuple(r) for r in runs] == want
        assert collapsed == plain_collapse(words, want)
    kept = repetitions.collapse(docs)
    assert kept.columns == docs.columns
    assert {r[1] for r in kept.where("doc_id in (5, 9)").collect()} >= {"a", "x y"}

    for doc_id, n_runs, *longest, runs_hash, text_hash in repetitions.repetition_report(docs.limit(100)).collect():
        options = [t for i, t, _ in rows[:100] if i == doc_id]
        for words in ((t or "").split() for t in options):
            want = plain_runs(words) if len(words) < 5000 else [(0, 5000, 1)]
            if hashlib.sha256(plain_collapse(words, want).encode()).hexdigest() == text_hash:
                best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=None)
                assert longest == ([best[0], best[1], best[2], 1000 * best[1] // best[2]] if best else [None] * 4)
                assert hashlib.sha256("".join("%d,%d,%d\n" % r for r in want).encode()).hexdigest() == runs_hash
                assert n_runs == len(want)
                break
        else:
            raise AssertionError(doc_id)
    assert repetitions.repetition_report(docs.where("false")).count() == 0


def test_texts_are_kept_apart():
    words = np.array([1] * 12)
    found = repetitions.find_runs(words, np.repeat([0, 1, 3], [3, 7, 2]))
    assert found.tolist() == [[1, 0, 7, 1]]
    assert repetitions.find_runs(np.zeros(0, np.int64), np.zeros(0, np.int64)).tolist() == []
