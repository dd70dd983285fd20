"""Choose documents that resemble wanted text, by importance resampling.

Two generative models over hashed n-grams are fitted on labelled rows, one of the
wanted text and one of the other raw text.  The n-grams are single words, runs of signs,
and pairs of neighbours among these.  A document's importance weight is the ratio of its
probabilities under the two.  Adding Gumbel noise to the logarithm and keeping the k
highest draws k documents without replacement in proportion to their weights.

The models differ only where the labels prove it: an n-gram whose likelihood ratio
test is not significant among all n-grams tested at once is equally likely in both.
All other n-grams count, for or against a text.  What a text holds at all and how
often it holds it are tested apart.  The words of one text depend on each other, so
that each occurrence counts for a tenth.  The sum is taken relative to the text's
length, or long texts would collect chance hits.  Near copies count once in fitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarrykit.llm.scratch import saved
from quarrykit.llm.words import Words, mix, shingles, words

#: Labelled rows to fit on, chosen by the hash of their ids.
FIT_ROWS = 20_000
#: Parts in which the n-grams of these rows are added up.
PARTS = 64
#: What one occurrence of an n-gram counts, as against its presence in a text.
OCCURRENCE = 0.1
#: Number of words at which a text's length halves its sum; much shorter texts keep theirs.
LENGTH = 1000
#: Pseudo-count of an n-gram that a model has not seen.
SMOOTHING = 0.01
#: Log weight from which a document is one to keep; sets how many are drawn.
KEEP_WEIGHT = -1.0


def ngrams(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of all pairs of neighbouring words, each with its row."""
    one, row = found.hashes, found.rows
    same = row[1:] == row[:-1]
    pairs = mix(one[:-1] * np.uint64(3) + one[1:])[same]
    return np.concatenate([one, pairs]).view(np.int64), np.concatenate([row, row[1:][same]])


def _added(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams in order, and the sums of their rows of counts."""
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def _log_ratio(wanted: str, other: str, share: float, tests: int) -> Column:
    """Log ratio of an n-gram's probabilities in wanted and other text; 0 if they may be equal.

    ``share`` is the other text's part of all counts.
    """
    good, bad = F.col(wanted), F.col(other)
    both = good + bad
    evidence = (bad * F.ln(F.greatest(bad, F.lit(1)) / (both * share))
                + good * F.ln(F.greatest(good, F.lit(1)) / (both * (1 - share))))
    ratio = F.ln((good / (1 - share) + SMOOTHING) / (bad / share + SMOOTHING))
    return F.when(evidence >= float(np.log(tests / 0.05)), ratio).otherwise(0.0)


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit on at most ``rows`` labelled documents.

    Returns the telling n-grams, sorted, the log ratios of their presence in a text and those of
    each occurrence.

    Expects labels with doc_id, quality and toxic; text of quality 1 that is not toxic is wanted.
    Labels with nulls are left out.  Without rows of both kinds nothing tells, and every
    document has weight one.
    """
    chosen = (labels.where("quality is not null and toxic is not null and doc_id is not null")
              .select(F.col("doc_id").alias("labelled"), F.expr("quality = 1 and toxic = 0").alias("wanted"))
              .orderBy(F.xxhash64("labelled"), "labelled", "wanted").limit(rows))

    columns = ["wanted", "other", "wanted_times", "other_times"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the n-grams of some texts at a time, and deal them to parts by hash as packed arrays."""
        for batch in batches:
            wanted = batch.column(1).to_numpy(zero_copy_only=False)
            for found in words(batch.column(0), part_signs=True):
                gram, row = ngrams(found)
                order = np.lexsort((row, gram))
                gram, row = gram[order], row[order]
                first = np.ones(len(gram), bool)
                first[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
                times = np.diff(np.append(np.flatnonzero(first), len(gram)))
                gram, good = gram[first], wanted[found.first + row[first]].astype(np.int64)
                each, counts = _added(gram, np.stack([good, 1 - good, good * times, (1 - good) * times], 1))
                part = each % PARTS
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(PARTS + 1))
                packed = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(PARTS), pa.int32()), pa.array([each[p].tobytes() for p in packed]),
                     pa.array([counts[p].astype("i4").tobytes() for p in packed])], ["part", "grams", "counts"])

    def count(table: pa.Table) -> pa.Table:
        """Add up a part.  N-grams seen once can't be significant; one row without a gram stands for all of them."""
        grams = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["grams"]])
        counts = np.concatenate([np.frombuffer(x.as_py(), "i4").reshape(-1, 4) for x in table["counts"]])
        each, counts = _added(grams, counts.astype(np.int64))
        once = counts[:, 2:].sum(1) == 1
        sums = np.vstack([counts[~once], counts[once].sum(0)])
        distinct = np.append(np.ones(len(sums) - 1, np.int64), once.sum())
        table = pa.table({"gram": pa.array([*each[~once].tolist(), None], pa.int64()),
                          **{c: sums[:, i] for i, c in enumerate(columns)}, "distinct": distinct})
        return table if once.any() else table.slice(0, len(sums) - 1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.full(batch.num_rows, np.uint64(2**64 - 1))
            for found in words(batch.column(2)):
                hashes, row = shingles(found, 5)
                np.minimum.at(least, found.first + row, hashes)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(least.view(np.int64))],
                                             ["labelled", "wanted", "sketch"])

    # Near copies mostly share their least shingle; one of them is evidence enough.  The joins'
    # small sides have at most ``rows`` rows.
    texts = docs.select("doc_id", "text")
    single = saved(texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
                   .select("labelled", "wanted", "text")
                   .mapInArrow(sketch, "labelled bigint, wanted boolean, sketch bigint")
                   .groupBy("sketch", "wanted").agg(F.min("labelled").alias("labelled")).drop("sketch"))
    counts = saved(texts.join(F.broadcast(single), F.col("doc_id") == F.col("labelled")).select("text", "wanted")
                   .mapInArrow(deal, "part int, grams binary, counts binary").groupBy("part")
                   .applyInArrow(count, ", ".join(f"{c} bigint" for c in ["gram", *columns, "distinct"])))
    *total, tests = counts.agg(*[F.sum(c) for c in columns], F.sum("distinct")).first()
    if not total[0] or not total[1]:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0)
    telling = (counts.where("gram is not null").select("gram", _log_ratio("wanted", "other", total[1] / (total[0] + total[1]), tests).alias("presence"),
                             _log_ratio("wanted_times", "other_times", total[3] / (total[2] + total[3]), tests).alias("times"))
               .where("presence != 0 or times != 0").orderBy("gram").collect())
    return (np.array([r["gram"] for r in telling], np.int64), np.array([r["presence"] for r in telling]),
            np.array([r["times"] for r in telling]))


def log_weight(model: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """Column function: log importance weight of a text relative to its length; null and empty texts have 0."""
    known, presence, times = model

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for found in words(texts, part_signs=True) if len(known) else ():
            gram, row = ngrams(found)
            at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            hit = known[at] == gram
            once = np.unique(row[hit] * len(known) + at[hit])
            n = len(found.starts) - 1
            total = (np.bincount(once // len(known), presence[once % len(known)], n)
                     + OCCURRENCE * np.bincount(row[hit], times[at[hit]], n))
            out[found.first : found.first + n] = total * LENGTH / (np.diff(found.starts) + LENGTH)
        return pa.array(out)

    return weigh


def gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise that depends only on the key and the seed."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.ln(-F.ln(uniform))


def kth_highest(values: DataFrame, name: str, k: int, bins: int = 4096) -> float | None:
    """The k-th highest value of a column, found by histograms of ever smaller ranges."""
    low, high = values.agg(F.min(name), F.max(name)).first()
    if k <= 0 or low is None:
        return None
    above = 0
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1))
        found = (values.where(F.col(name).between(low, high)).groupBy(place.alias("bin"))
                 .agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high"))
                 .orderBy(F.desc("bin")).collect())
        for r in found:
            if above + r["n"] >= k:
                low, high = r["low"], r["high"]
                break
            above += r["n"]
    return low


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0, keep_weight: float = KEEP_WEIGHT) -> DataFrame:
    """The drawn rows of ``docs``, with their columns as they are.

    As many are drawn as have a log weight of at least ``keep_weight``.  Null and empty texts have
    weight one; rows with equal ids share their noise.
    """
    weigh = log_weight(fit(docs, labels))
    key = weigh("text") + gumbel(F.col("doc_id"), seed)
    keys = saved(docs.select(weigh("text").alias("weight"), gumbel(F.col("doc_id"), seed).alias("noise"))
                 .select("weight", (F.col("weight") + F.col("noise")).alias("key")))
    cut = kth_highest(keys, "key", keys.where(F.col("weight") >= keep_weight).count())
    return docs.where(F.lit(False)) if cut is None else docs.where(key >= cut)


def resampled_documents(spark, folder: str) -> DataFrame:
    """Ids, sources, languages and lengths of the documents drawn from the whole table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return resample(docs, labels).select("doc_id", "source", "lang", "n_chars")
