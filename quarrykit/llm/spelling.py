"""Spelling variants in the vocabulary of a corpus: words one letter apart, grouped under the usual form.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Then
they agree in one half, letter by letter.  Spark deals words by their halves to tasks, so that any two
near words meet in one, and each task finds the near words of all its words with an FM-index.

The index covers the task's words, parted by delimiters.  An interval of suffix ranks stands for all
places where a pattern occurs, and one more letter in front narrows it.  The search scheme has two
parts.  One starts at a word's end, matches the last half exactly and goes on through the first half
with one error allowed; the other does the same from the front, on an index of the reversed words.
As words are whole, each part starts at a delimiter and needs no interval in the other index.
Branches that only the word itself can end are left at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrykit.llm.groups import meetings
from quarrykit.llm.scratch import saved

#: Fewest letters and occurrences of a word, and how many times as frequent its usual form is at least.
LETTERS, OCCURRENCES, RATIO = 6, 5, 5
#: Words in a task's index; queries that are searched at once.
INDEX, QUERIES = 40_000, 5_000
#: Distinct words that a task counts before it hands them on.
COUNTED = 200_000


def vocabulary(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """Columns word and n: runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF), with A-Z lower-cased."""
    word = re.compile(f"[a-zÀ-ÿ]{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Bytes lower-case A-Z only.
                counts.update(word.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences))


class SuffixIndex:
    """FM-index over distinct words in code-point order, given as letter codes from 1 on."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        n, size = len(lengths), len(letters) + len(lengths)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(size, np.int64)
        text[np.setdiff1d(np.arange(size), ends, assume_unique=True)] = letters
        # The delimiters differ and come first, so that no comparison runs past a word.
        rank = text + n
        rank[ends] = np.arange(n)
        step = 1
        while True:
            order = np.argsort(rank * (size + n + text.max(initial=0)) + np.roll(rank, -step))
            pair = np.stack([rank[order], np.roll(rank, -step)[order]])
            new = np.cumsum((np.diff(pair, axis=1, prepend=pair[:, :1]) != 0).any(0))
            rank = np.empty(size, np.int64)
            rank[order] = new
            if new[-1] == size - 1:
                break
            step *= 2
        before = text[order - 1]
        self.size, self.keys = size, np.sort(before * size + np.arange(size))

    def extend(self, letter: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Move an edge of an interval to that of the interval with one more letter in front.

        The delimiter, letter 0, leads to word numbers.
        """
        return np.searchsorted(self.keys, letter * self.size + edge)


def _near(letters: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs (word, near word) whose last ``exact`` letters agree, with one error before them."""
    index, heads, alphabet = SuffixIndex(letters, lengths), np.cumsum(lengths) - lengths, np.unique(letters)

    def advance(state: np.ndarray) -> np.ndarray:
        """Match the next letter, or the delimiter before the first one."""
        word, low, high, left = state
        letter = np.where(left > 0, letters[heads[word] + np.maximum(left, 1) - 1], 0)
        return np.stack([word, index.extend(letter, low), index.extend(letter, high), left - 1])

    for at in range(0, len(lengths), QUERIES):
        word = np.arange(at, min(at + QUERIES, len(lengths)))
        # Each column is a word, its interval, and the number of letters still to match.
        whole = np.stack([word, np.zeros_like(word), np.full_like(word, len(lengths)), lengths[word]])
        wrong = np.zeros((4, 0), np.int64)
        while whole.shape[1] or wrong.shape[1]:
            wrong = advance(wrong)
            wrong = wrong[:, wrong[1] < wrong[2]]
            yield wrong[:2, wrong[3] < 0]
            wrong = wrong[:, wrong[3] >= 0]

            open_ = whole[:, whole[3] <= lengths[whole[0]] - exact[whole[0]]]
            word, low, high, left = np.repeat(open_, len(alphabet), axis=1)
            letter = np.tile(alphabet, open_.shape[1])
            more = np.stack([word, index.extend(letter, low), index.extend(letter, high), left])
            found = more[1] < more[2]
            more, letter = more[:, found], letter[found]
            other = (more[3] > 0) & (letter != letters[heads[more[0]] + np.maximum(more[3], 1) - 1])
            back = np.array([[0], [0], [0], [1]])
            wrong = np.concatenate([wrong, more, more[:, other] - back, open_[:, open_[3] > 0] - back], axis=1)

            whole = advance(whole[:, whole[3] > 0])
            # The word itself is always among those found.
            whole = whole[:, whole[2] - whole[1] > 1]


def near_words(words: list[str]) -> np.ndarray:
    """All pairs (i, j) of distinct words that are one letter apart."""
    found = [np.zeros((2, 0), np.int64)]
    for way in (1, -1):
        order = sorted(range(len(words)), key=lambda i: words[i][::way])
        lengths = np.array([len(words[i]) for i in order], np.int64)
        points = np.frombuffer("".join(words[i][::way] for i in order).encode("utf-32-le"), "<u4")
        letters = np.unique(points, return_inverse=True)[1].astype(np.int64) + 1
        number = np.array(order, np.int64)
        found += [number[pairs] for pairs in _near(letters, lengths, (lengths + (way < 0)) // 2)]
    return np.unique(np.concatenate(found, axis=1), axis=1)


def _pairs(table: pa.Table) -> pa.Table:
    """Near pairs among the words of a task, with the count of the second one."""
    counts = dict(zip(table["word"].to_pylist(), table["n"].to_pylist(), strict=True))
    a, b = near_words(list(counts))
    words, n = pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())
    return pa.table({"word": words.take(pa.array(a)), "near": words.take(pa.array(b)), "near_n": n.take(pa.array(b))})


def near_pairs(words: DataFrame) -> DataFrame:
    """Each word of (word, n), n its count, with every near word and that one's count: word, near, near_n."""
    # Of two near words the shorter one has ``size`` letters, the other as many or one more.
    size = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    first = F.ceil(F.col("size") / 2).cast("int")
    halves = F.array(F.xxhash64("size", F.lit(0), F.left(F.col("word"), first)),
                     F.xxhash64("size", F.lit(1), F.right(F.col("word"), F.col("size") - first)))
    dealt = saved(words.select("word", "n", size).select("word", "n", F.explode(halves).alias("half")))
    tasks = dealt.count() // INDEX + 1
    return (meetings(dealt, "half", "word", INDEX)
            .groupBy(F.pmod(F.xxhash64("half", "part"), F.lit(tasks)).alias("task"))
            .applyInArrow(_pairs, "word string, near string, near_n bigint").distinct())


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word of (word, n) with its usual form: word, form, root, n, n_near and form_n.

    The form is the near word of largest count, the first in code-point order among equals, if it has
    at least ``ratio`` times the word's count; else it is null.  ``root`` is where the forms lead to in
    the end, the word itself if it has none.
    """
    words = saved(words.select("word", "n"))
    best = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    formed = saved(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    # Each round doubles the steps taken; counts grow on the way, so there are few and no circles.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        steps = saved(roots.join(ahead, F.col("root") == F.col("at"), "left"))
        roots = steps.select("word", F.coalesce("next", "root").alias("root"))
        if steps.where("next is not null").isEmpty():
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variant_report(docs: DataFrame) -> DataFrame:
    """The frequent words of ``docs``, each with its usual form; see ``spelling_variants``."""
    return spelling_variants(vocabulary(docs))
