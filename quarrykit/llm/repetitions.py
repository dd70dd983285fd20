"""Passages that repeat themselves: runs of words with a period, and texts without the repeats.

A run is a stretch of words in which each word equals the one ``period`` words before it, that
no neighbouring word extends.  Runs count from four periods and six words on, and the period is the
smallest that fits.

The method builds a dictionary of basic factors.  Every stretch of 1, 2, 4, 8, ... words gets a
number, equal stretches the same one; a stretch is named by the numbers of its two halves.  For
each length, a stretch and its next occurrence propose their distance as a period, if it is at most
the length and more than half of it.  Within a run the occurrences of a stretch form an
arithmetic progression with the period as its step, so the proposals of a run's words are all equal
and lie side by side: the first and the last of them give the whole run.  As each period belongs to
one length only, no run comes up twice.  Stretches that occur once drop out, so ordinary text
costs little more than its single words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fewest words, and fewest periods, in a run.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that are handled at once; a longer text is handled alone.
WORDS = 1 << 18


def find_runs(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Runs in texts given one after the other, as rows (text, start, length, period).

    ``words`` holds a number for each word and ``rows`` the text that it belongs to, ascending.
    ``start`` counts from the text's first word; runs come by text, start and period.
    """
    n, size = len(words), 1
    heads = np.searchsorted(rows, np.arange(rows[-1] + 2 if n else 1))
    at, found = np.arange(n), [np.zeros((0, 4), np.int64)]
    # The stretch that starts at ``at[i]`` has number ``name[i]``.
    name = rows * (words.max(initial=0) + 1) + words
    while len(at):
        order = np.argsort(name, kind="stable")
        again = name[order[1:]] == name[order[:-1]]
        step = np.zeros(len(at), np.int64)
        step[order[:-1][again]] = (at[order[1:]] - at[order[:-1]])[again]
        step[(step > size) | (step <= size // 2)] = 0
        # Neighbouring stretches with equal steps are one run; those of another text can't have the same.
        border = np.ones(len(at) + 1, bool)
        border[1:-1] = (np.diff(step) != 0) | (np.diff(at) != 1) | (np.diff(rows[at]) != 0)
        border = np.flatnonzero(border)
        first, last = border[:-1], border[1:] - 1
        period = step[first]
        length = at[last] - at[first] + size + period
        run = (period > 0) & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        start = at[first[run]]
        found.append(np.stack([rows[start], start - heads[rows[start]], length[run], period[run]], 1))

        # Name stretches of twice the length by their halves, where both occur more than once.
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        number = np.full(n + size, -1)
        number[at[order]] = np.cumsum(np.append(True, ~again))
        number[at[~repeated]] = -1
        at = at[repeated]
        left, right = number[at], number[at + size]
        both = (right >= 0) & (rows[at] == rows[np.minimum(at + size, n - 1)])
        at, name = at[both], left[both] * (n + 1) + right[both]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that a run (text, start, length, period) repeats."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 1] + runs[:, 3], 1)
    np.add.at(edges, runs[:, 1] + runs[:, 2], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist())


_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


@F.arrow_udf(T.StructType([T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())]))
def repeats(texts: pa.Array) -> pa.Array:
    """The runs of each text, by start and period, and the text without their repeats.

    Words are parted by ASCII white space and compared as they are.  A null is an empty text.
    """
    counts, runs, collapsed = [], [np.zeros((0, 4), np.int64)], []

    def handle(held: list[list[bytes]]) -> None:
        sizes = [len(words) for words in held]
        codes = pa.array([w for words in held for w in words], pa.large_binary()).dictionary_encode().indices
        found = find_runs(codes.to_numpy().astype(np.int64), np.repeat(np.arange(len(held)), sizes))
        cuts = np.searchsorted(found[:, 0], np.arange(len(held) + 1))
        counts.append(np.diff(cuts))
        runs.append(found)
        collapsed.extend(without_repeats(words, found[a:b]) for words, a, b in zip(held, cuts[:-1], cuts[1:], strict=True))

    held, size = [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()
        if held and size + len(words) > WORDS:
            handle(held)
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        handle(held)
    runs = np.concatenate(runs)
    each = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
    ends = np.cumsum(np.concatenate([[0], *counts]))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each), pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["runs", "collapsed"])


def collapse(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the repeats of every run taken out of ``text``; other columns as they are.

    Words of a text that has such a run are joined by single spaces; other texts stay as they are.
    """
    found = repeats("text")
    return docs.withColumn("text", F.when(F.size(found["runs"]) > 0, found["collapsed"]).otherwise(F.col("text")))


def repetition_report(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: the number of runs, the longest one, and digests of all runs and the collapsed text.

    Of equally long runs the first counts, then the one of the smaller period; ``exponent_milli`` is
    a thousand times its number of periods, rounded down.
    """
    found = docs.select("doc_id", repeats("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
