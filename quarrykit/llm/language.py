"""Language identification by rank-order profiles of character n-grams.

A language's profile ranks its most frequent n-grams (one to three characters,
words padded with a space).  A document's own most frequent n-grams are ranked
the same way; the out-of-place distance to a profile adds up how far each
n-gram's rank lies from its rank in the profile, with a fixed penalty for one
that the profile lacks.  The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarrykit.llm.words import mix, slices

#: N-grams are told apart by this many bits of their hash.
GRAM_BITS = 22
#: Ranks in a profile, and ranks taken from a document.
RANKS = 400

_LETTER: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    if not _LETTER:
        _LETTER.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTER[0]


def gram_counts(texts: pa.Array, group: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, ...]]:
    """Count the character n-grams of each row, or of all rows of a group together.

    Yields for each slice of rows: the first row, the number of rows, then the row (or group),
    the n-gram's hash and its count, ordered by row and hash.  Anything but a letter parts words;
    only n-grams with a letter count.
    """
    lower = pc.utf8_lower(texts.cast(pa.large_string()))
    for first, data, ends in slices(lower):
        # One code point for each byte that begins a character.
        begins = (data & 0xC0) != 0x80
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        ends = np.concatenate([[0], np.cumsum(begins)])[ends]
        letter = _letters()[points]
        row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        # Runs of other characters shrink to one space, and every row ends with one.
        keep = letter.copy()
        keep[:-1] |= letter[1:] | (row[1:] != row[:-1])
        keep[-1:] = True
        chars = np.where(letter, points, np.uint32(32))[keep].astype(np.uint64)
        row = row[keep]
        if len(chars) == 0:
            yield first, len(ends), *(np.zeros(0, np.int64),) * 3
            continue
        key = (row if group is None else group[first + row]).astype(np.int64) << GRAM_BITS
        keys, code, same = [], np.zeros(len(chars), np.uint64), np.ones(len(chars), bool)
        for size in range(3):
            before = np.concatenate([np.full(size, 32, np.uint64), chars[: len(chars) - size]])
            same[:size] = False
            same[size:] &= row[size:] == row[: len(row) - size]
            before = np.where(same, before, np.uint64(32))
            code = code | before << np.uint64(21 * size)
            # A padded n-gram reaches over one border of a word, not over the space between two.
            whole = chars != 32 if size == 0 else (chars != 32) | (before != 32)
            hashes = (mix(code + np.uint64(size)) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)
            keys.append((key | hashes)[whole])
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield first, len(ends), found >> GRAM_BITS, found & ((1 << GRAM_BITS) - 1), counts


def learn_profiles(labelled: DataFrame, ranks: int = RANKS) -> dict[str, np.ndarray]:
    """Rank the n-grams of each language over all texts of rows with a ``lang``.

    Returns the hashes of each language's ``ranks`` most frequent n-grams, the most frequent first.
    A language without any letter in its texts has no profile.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            group = langs.indices.to_numpy(zero_copy_only=False)
            for _, _, row, gram, n in gram_counts(batch.column(0), group):
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(row)), pa.array(gram), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"])

    counts = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
              .mapInArrow(count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= ranks)
    profiles = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "gram"))).alias("grams"))
    return {r["lang"]: np.array([g["gram"] for g in r["grams"]]) for r in profiles.orderBy("lang").collect()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], ranks: int = RANKS) -> DataFrame:
    """Name the language of every text: columns doc_id, lang_pred and score.

    ``score`` is the relative lead of the nearest profile over the next, from 0 to 1.  A text that is
    null or has no letter is ``und`` with score 0, as is every text when there are no profiles.
    Equally near languages resolve to the first by name.
    """
    names = np.array([*sorted(profiles), "und"], object)
    place = np.full((len(profiles), 1 << GRAM_BITS), ranks, np.int16)
    for i, name in enumerate(sorted(profiles)):
        place[i, profiles[name]] = np.arange(len(profiles[name]))
    known = np.flatnonzero((place < ranks).any(axis=0))
    ranked = place[:, known]

    def name_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = np.full(1 << GRAM_BITS, len(known), np.int32)
        index[known] = np.arange(len(known))
        table = np.concatenate([ranked, np.full((len(ranked), 1), ranks, np.int16)], axis=1).astype(np.int32)
        for batch in batches:
            best = np.full(batch.num_rows, len(table))
            score = np.zeros(batch.num_rows)
            for first, rows, row, gram, n in gram_counts(batch.column(1)) if len(table) else ():
                order = np.lexsort((gram, -n, row))
                row, gram = row[order], gram[order]
                starts = np.searchsorted(row, np.arange(rows))
                at = np.arange(len(row)) - starts[row]
                top = at < ranks
                row, gram, at = row[top], gram[top], at[top]
                places = table[:, index[gram]]
                out = np.where(places < ranks, np.abs(places - at), ranks)
                far = np.stack([np.bincount(row, x, rows) for x in out])
                some = np.flatnonzero(np.bincount(row, minlength=rows))
                near = far[:, some].argmin(axis=0)
                best[first + some] = near
                if len(table) > 1:
                    two = np.partition(far[:, some], 1, axis=0)
                    score[first + some] = (two[1] - two[0]) / np.maximum(two[1], 1)
                else:
                    score[first + some] = 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        name_language, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id, parts: int, part: int):
    """Whether the checksum of the id, as text, falls in one part of ``parts``; null ids do not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def language_report(spark, folder: str) -> DataFrame:
    """Predict the language of every document from profiles of three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = held_out(F.col("doc_id"), 4, 2)
    found = identify(docs, learn_profiles(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")
