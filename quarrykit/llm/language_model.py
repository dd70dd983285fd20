"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts the pairs; the model is kept as sorted hash arrays that workers
memory-map, so that it may be larger than their memory.

    p(w | v) = (c(v w) - D(c(v w))) / c(v) + gamma(v) * p(w)
    p(w)     = (t(w) - D'(t(w))) / t + gamma' / (V + 1)

``t(w)`` is the number of different words seen before w, ``t`` the sum of these, V the number of
different words and ``V + 1`` leaves room for one unknown word.  Each level has three discounts,
for counts of 1, 2 and more, from its counts of counts.

Words and pairs are dealt to buckets by hash, as many as the text needs for each to fit in a task.
A pair goes with its first word, but those of frequent words spread over all buckets; what they tell
about the word is added up afterwards.  Tasks add up pairs before they hand them on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrykit.llm.hash_arrays import ArrayFolder, write_array
from quarrykit.llm.language import held_out
from quarrykit.llm.scratch import saved, shared_folder
from quarrykit.llm.words import Words, mix, words

#: Stand for the start and the end of a text; no word is hashed to them on purpose.
BEGIN, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
#: Pairs that a task gathers before it adds them up.
HELD_PAIRS = 4_000_000
#: A word is frequent if it makes up one token in so many; there are no more such words than that.
FREQUENT = 2000
#: Characters of text for each bucket of the model.
BUCKET_CHARS = 6_000_000

WORD = np.dtype([("word", "u8"), ("count", "i8"), ("before", "i8"), ("after", "i8"),
                 ("ones", "i8"), ("twos", "i8"), ("more", "i8")])


def pairs(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token of a slice with the one before it, and its row; every row ends with ``END``."""
    sizes = np.diff(found.starts) + 1
    ends = np.cumsum(sizes) - 1
    after = np.full(int(sizes.sum()), END)
    inside = np.ones(len(after), bool)
    inside[ends] = False
    after[inside] = found.hashes
    before = np.concatenate([[BEGIN], after[:-1]])
    before[ends[:-1] + 1] = BEGIN
    return before, after, np.repeat(np.arange(len(sizes)), sizes)


def pair_keys(before: np.ndarray, after: np.ndarray, bits: int, frequent: np.ndarray) -> np.ndarray:
    """Hash of a pair: the bucket on top of 32 bits of both words.

    The bucket is that of the first word, or of the pair if the word is among the ``frequent`` ones, sorted.
    """
    both = mix(before * np.uint64(3) + after)
    bucket = before >> np.uint64(64 - bits)
    if len(frequent):
        spread = frequent[np.minimum(np.searchsorted(frequent, before), len(frequent) - 1)] == before
        bucket = np.where(spread, both & np.uint64((1 << bits) - 1), bucket)
    return bucket << np.uint64(32) | both >> np.uint64(32)


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the words, the beginning of a text included, that many pairs start with.

    Tasks hand on only the words that are frequent among their own tokens, with their counts.  A word
    with twice the share asked for can't lose more than half of its count that way, so it is found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            word, n = np.unique(np.concatenate(held), return_counts=True)
            often = n * FREQUENT >= size
            return pa.RecordBatch.from_arrays(
                [pa.array([None, *word[often].view(np.int64).tolist()], pa.int64()), pa.array([size, *n[often].tolist()], pa.int64())],
                ["word", "n"])

        for batch in batches:
            for found in words(batch.column(0)):
                held.append(pairs(found)[0])
                size += len(held[-1])
                if size >= HELD_PAIRS:
                    yield out()
                    held, size = [], 0
        if held:
            yield out()

    counts = saved(docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.where("word is null").agg(F.max("n")).first()[0] or 0
    found = counts.where(F.col("word").isNotNull() & (F.col("n") * FREQUENT >= total)).collect()
    return np.sort(np.array([r["word"] for r in found], np.int64).view(np.uint64))


def _summed(keys: tuple[np.ndarray, ...], values: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Sort by the keys, the first one first, and add up the values of equal ones."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    at = np.flatnonzero(new)
    return tuple(k[at] for k in keys), np.add.reduceat(values[order], at) if len(at) else values


def _blobs(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_py(), kind) for x in column)])


class Model(NamedTuple):
    """Where the arrays lie, and what holds for the whole model."""

    folder: str
    bits: int
    frequent: np.ndarray
    tokens: int
    distinct: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_total: int
    word_gamma: float


def discounts(n: list[int]) -> tuple[float, ...]:
    """Discounts for counts 0, 1, 2 and more, from how many entries have a count of 1, 2, 3 and 4."""
    if min(n[:3]) <= 0:
        return 0.0, 0.5, 0.75, 0.9
    y = n[0] / (n[0] + 2 * n[1])
    return 0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))


def train(docs: DataFrame) -> Model:
    """Count all texts of ``docs`` and write the model; null and empty texts are just an end."""
    folder = shared_folder(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(2, int(np.ceil(np.log2(max(size, 1) / BUCKET_CHARS))))
    frequent = frequent_words(docs)
    kinds = "bucket int, before binary, runs binary, after binary, n binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            both = [np.concatenate(x) for x in zip(*held, strict=True)]
            (before, after), n = _summed(tuple(both), np.ones(len(both[0]), np.int64))
            of = pair_keys(before, after, bits, frequent) >> np.uint64(32)
            order = np.argsort(of, kind="stable")
            of, before, after, n = of[order], before[order], after[order], n[order]
            cuts = np.searchsorted(of, np.arange((1 << bits) + 1))
            rows = []
            for bucket in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[bucket], cuts[bucket + 1])
                first, runs = np.unique(before[part], return_counts=True)
                rows.append((int(bucket), first.tobytes(), runs.astype("u4").tobytes(),
                             after[part].tobytes(), n[part].astype("u4").tobytes()))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 4, strict=True)],
                ["bucket", "before", "runs", "after", "n"])

        for batch in batches:
            for found in words(batch.column(0)):
                before, after, _ = pairs(found)
                held.append((before, after))
                size += len(after)
                if size >= HELD_PAIRS:
                    yield out()
                    held, size = [], 0
        if held:
            yield out()

    def merge(table: pa.Table) -> pa.Table:
        """Store the pairs of a bucket; hand on what they tell about their words."""
        bucket = table["bucket"][0].as_py()
        before = np.repeat(_blobs(table["before"], "u8"), _blobs(table["runs"], "u4"))
        (before, after), n = _summed((before, _blobs(table["after"], "u8")), _blobs(table["n"], "u4").astype(np.int64))
        keys = pair_keys(before, after, bits, frequent).astype("u4")
        order = np.argsort(keys, kind="stable")
        write_array(folder, f"pairs-{bucket}", keys[order])
        stored = n[order]
        write_array(folder, f"counts-{bucket}", np.minimum(stored, 255).astype("u1"))
        many = np.flatnonzero(stored >= 255)
        write_array(folder, f"many-{bucket}", np.stack([many, stored[many]], axis=1).astype("i8").ravel())

        first, at = np.unique(before, return_index=True)
        firsts = np.zeros(len(first), WORD)
        firsts["word"] = first
        for name, value in (("after", n), ("ones", n == 1), ("twos", n == 2), ("more", n > 2)):
            firsts[name] = np.add.reduceat(value.astype(np.int64), at)
        order = np.argsort(after, kind="stable")
        second, at = np.unique(after[order], return_index=True)
        seconds = np.zeros(len(second), WORD)
        seconds["word"] = second
        seconds["count"] = np.add.reduceat(n[order], at)
        seconds["before"] = np.diff(np.append(at, len(order)))
        known = np.concatenate([firsts, seconds])
        known = known[np.argsort(known["word"], kind="stable")]
        cuts = np.searchsorted(known["word"] >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
        some = np.flatnonzero(np.diff(cuts))
        # Column after column, which packs far better than row after row.
        parts = [b"".join(np.ascontiguousarray(known[f][cuts[i] : cuts[i + 1]]).tobytes() for f in WORD.names) for i in some]
        seen = [int((n == k).sum()) for k in (1, 2, 3, 4)]
        return pa.table({"bucket": pa.array(some, pa.int32()), "words": pa.array(parts, pa.binary()),
                         "seen": pa.array([seen if i == 0 else [0] * 4 for i in range(len(some))], pa.list_(pa.int64()))})

    def settle(table: pa.Table) -> pa.Table:
        """Add up what is known of each word and store it."""
        parts = []
        for blob in table["words"]:
            columns = np.frombuffer(blob.as_py(), "u8").reshape(len(WORD.names), -1)
            part = np.zeros(columns.shape[1], WORD)
            for name, column in zip(WORD.names, columns, strict=True):
                part[name] = column.view(WORD[name])
            parts.append(part)
        known = np.concatenate(parts)
        known = known[np.argsort(known["word"], kind="stable")]
        word, at = np.unique(known["word"], return_index=True)
        total = np.zeros(len(word), WORD)
        total["word"] = word
        for name in WORD.names[1:]:
            total[name] = np.add.reduceat(known[name], at)
        write_array(folder, f"words-{table['bucket'][0].as_py()}", total)
        told = total["count"] > 0
        types = total["before"][told]
        sums = [int(told.sum()), int(total["count"].sum()), int(types.sum()),
                *(int((types == k).sum()) for k in (1, 2, 3, 4))]
        return pa.table({"seen": pa.array([np.sum(table["seen"].to_pylist(), axis=0).tolist()], pa.list_(pa.int64())),
                         "sums": pa.array([sums], pa.list_(pa.int64()))})

    rows = (docs.select("text").mapInArrow(count, kinds)
            .groupBy("bucket").applyInArrow(merge, "bucket int, words binary, seen array<bigint>")
            .groupBy("bucket").applyInArrow(settle, "seen array<bigint>, sums array<bigint>").collect())
    seen = np.sum([r["seen"] for r in rows], axis=0).tolist() if rows else [0] * 4
    distinct, tokens, types, *of = np.sum([r["sums"] for r in rows], axis=0).tolist() if rows else [0] * 7
    pair_cut, word_cut = discounts(seen), discounts(of)
    gamma = (word_cut[1] * of[0] + word_cut[2] * of[1] + word_cut[3] * (distinct - of[0] - of[1])) / types if types else 1.0
    return Model(folder, bits, frequent, tokens, distinct, pair_cut, word_cut, types, gamma)


class Lookup:
    """Reads a model's arrays; made once in each task."""

    def __init__(self, model: Model):
        self.model, self.arrays = model, ArrayFolder(model.folder)

    def _buckets(self, sorted_keys: np.ndarray, shift: int) -> Iterator[tuple[int, slice]]:
        of = (sorted_keys >> np.uint64(shift)).astype(np.int64)
        at = np.flatnonzero(np.diff(of, prepend=-1))
        for start, end in zip(at.tolist(), [*at[1:].tolist(), len(of)], strict=True):
            yield int(of[start]), slice(start, end)

    def words(self, unique: np.ndarray) -> np.ndarray:
        """What is known of each of these words, sorted; zeros for an unknown one."""
        out = np.zeros(len(unique), WORD)
        for bucket, part in self._buckets(unique, 64 - self.model.bits):
            known = self.arrays.get(f"words-{bucket}", WORD)
            if len(known):
                at = np.minimum(np.searchsorted(known["word"], unique[part]), len(known) - 1)
                out[part] = np.where(known["word"][at] == unique[part], known[at], np.zeros(1, WORD))
        return out

    def pair_counts(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        keys, back = np.unique(pair_keys(before, after, self.model.bits, self.model.frequent), return_inverse=True)
        out = np.zeros(len(keys), np.int64)
        for bucket, part in self._buckets(keys, 32):
            known = self.arrays.get(f"pairs-{bucket}", "u4")
            if len(known):
                asked = keys[part].astype("u4")
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                n = np.where(known[at] == asked, self.arrays.get(f"counts-{bucket}", "u1")[at], 0).astype(np.int64)
                if (n == 255).any():
                    many = self.arrays.get(f"many-{bucket}", "i8").reshape(-1, 2)
                    n[n == 255] = many[np.searchsorted(many[:, 0], at[n == 255]), 1]
                out[part] = n
        return out[back]

    def follow(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word after the one before it, and how often it occurs in training."""
        m = self.model
        unique, back = np.unique(np.concatenate([after, before]), return_inverse=True)
        known = self.words(unique)
        now, last = known[back[: len(after)]], known[back[len(after) :]]
        cut = np.array(m.word_discounts)
        lower = m.word_gamma / (m.distinct + 1) + (
            (now["before"] - cut[np.minimum(now["before"], 3)]) / max(m.word_total, 1))
        cut = np.array(m.pair_discounts)
        n = self.pair_counts(before, after)
        given = np.maximum(last["after"], 1)
        gamma = np.where(last["after"] > 0, (cut[1] * last["ones"] + cut[2] * last["twos"] + cut[3] * last["more"]) / given, 1)
        return (n - cut[np.minimum(n, 3)]) / given + gamma * lower, now["count"]

    def score(self, found: Words) -> dict[str, np.ndarray]:
        """Tokens, known tokens, unigram score and model score (log10) of each row of a slice."""
        before, after, row = pairs(found)
        chance, count = self.follow(before, after)
        rows, total = len(found.starts) - 1, self.model.tokens + 0.1 * (self.model.distinct + 1)
        return {"n_tokens": np.bincount(row, minlength=rows),
                "n_known": np.bincount(row, count > 0, rows).astype(np.int64),
                "base_score": np.bincount(row, np.log10((count + 0.1) / total), rows),
                "score": np.bincount(row, np.log10(chance), rows)}


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: doc_id, n_tokens, n_known, base_score, score and perplexity.

    ``base_score`` is the log10 probability under single-word frequencies with 0.1 added to each;
    ``score`` that under the model.  Null and empty texts are scored for their end alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(model)
        for batch in batches:
            for found in words(batch.column(1)):
                scored = lookup.score(found)
                ids = batch.column(0).slice(found.first, len(found.starts) - 1)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, scored.values())], ["doc_id", *scored])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(run, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def score_report(spark, folder: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = held_out(F.col("doc_id"), 10, 0)
    model = train(docs.where(~out))
    return score(docs, model).select("doc_id", out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                                     "base_score", "score", "perplexity")
