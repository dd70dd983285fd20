"""Mix the texts of several sources to target weights.

Each source's words are packed, document after document, into blocks of one
length.  The mix is a sequence of output shards; how many blocks of each source
a shard holds is a multinomial draw.  Every range of shards has its even part of what
each source owes, and its draws take from what is left of that, so that the totals
meet the targets and tasks can draw the ranges on their own.  A source's slots are numbered
through all shards and mapped to its blocks by one pseudorandom permutation per
pass over the source, which spreads repeats as evenly as can be: no block is
used twice before every other was used once.  Joining by (source, block) then
fills the slots.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarrykit.llm.scratch import saved
from quarrykit.llm.words import mix, word_counts

#: Weights of the sources in order of their names; they repeat.
WEIGHTS = (5, 2, 1)
#: Documents whose words are laid out by one task.
BIN_DOCS = 20_000
#: Shards whose contents are drawn by one task at once.
RANGE_SHARDS = 256
#: Pieces of texts that a task hands on at once.
PIECES = 2000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@F.arrow_udf(LongType())
def size_of(texts: pa.Array) -> pa.Array:
    return pa.array(word_counts(texts))


def source_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Share ``share`` times all words by weight; no source gives over ``most`` times its size.

    What a source cannot give goes to the others by weight, until none is above its limit.
    """
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def permuted(index: np.ndarray, sizes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Map each index below its size one to one to another, by a small Feistel network per seed.

    Results outside the range are mapped again until they fall inside.
    """
    half = np.uint64(1)
    bits = np.maximum(1, (np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.uint64) + half) // np.uint64(2))
    low = (half << bits) - half
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x, b, m, seed = out[todo], bits[todo], low[todo], seeds[todo]
        left, right = x >> b, x & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + seed + np.uint64(turn << 56)) & m)
        out[todo] = left << b | right
        todo = todo[out[todo] >= sizes[todo].astype(np.uint64)]
    return out.astype(np.int64)


class Mixture:
    """The plan of a mix of ``docs`` (doc_id, text, source; other columns are left out).

    ``sources``: number, source, words, blocks, target.  ``slots()``: shard, slot, number, block.

    A null text has no words and takes no part; null is a source of its own, the last; repeated rows
    each count; an empty table gives an empty mix.  The same documents and seed give the same mix.
    """

    def __init__(self, docs: DataFrame, block_words: int = 256, shard_blocks: int = 4096,
                 weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0):
        self.spark, self.block_words, self.shard_blocks, self.seed = (
            docs.sparkSession, block_words, shard_blocks, seed)
        self.docs = docs.select("doc_id", "source", "text")
        sized = saved(self.docs.select("doc_id", "source", size_of("text").alias("size")))
        found = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
        found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
        self.sizes = sized
        targets = source_targets([r["words"] for r in found],
                                 [weights[i % len(weights)] for i in range(len(found))], share, most)
        self.sources = self.spark.createDataFrame(
            [(i, r["source"], r["words"], -(-r["docs"] // BIN_DOCS), t)
             for i, (r, t) in enumerate(zip(found, targets, strict=True))],
            "number int, source string, words bigint, bins bigint, target double")
        # Every bin of a source begins a block of its own.
        self.bins = self._binned(sized).groupBy("number", "bin").agg(
            F.ceil(F.sum("size") / block_words).alias("blocks"))
        self.bins = self.bins.withColumn("first_block", F.sum("blocks").over(
            Window.partitionBy("number").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)))
        self.bins = saved(self.bins.fillna(0, "first_block"))
        blocks = {r["number"]: r["n"] for r in self.bins.groupBy("number").agg(F.sum("blocks").alias("n")).collect()}
        self.blocks = np.array([blocks[i] for i in range(len(found))], np.int64)
        self.due = np.array([round(t / max(r["words"], 1) * b) for t, r, b in
                             zip(targets, found, self.blocks, strict=True)], np.int64)

    def _binned(self, sized: DataFrame) -> DataFrame:
        small = F.broadcast(self.sources.select(F.col("source").alias("name"), "number", "bins"))
        return sized.join(small, F.col("source").eqNullSafe(F.col("name"))).withColumn(
            "bin", F.pmod(F.xxhash64("doc_id"), F.col("bins"))).drop("name", "bins")

    def laid_out(self, sized: DataFrame) -> DataFrame:
        """Add ``number`` and ``start``, the place of each row's first word within its source.

        One key never holds more than a bin of rows, however large its source.
        """
        before = F.sum("size").over(
            Window.partitionBy("number", "bin").orderBy(F.xxhash64("doc_id", F.lit(self.seed)), "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, -1))
        return (self._binned(sized.where("size > 0")).withColumn("start", F.coalesce(before, F.lit(0)))
                .join(self.bins.select("number", "bin", "first_block"), ["number", "bin"])
                .withColumn("start", F.col("start") + F.col("first_block") * self.block_words)
                .drop("bin", "first_block"))

    def shards(self) -> DataFrame:
        """Shard, source number, first slot of the source in the shard, and number of slots."""
        total = sum(self.due.tolist())
        many = -(-total // self.shard_blocks)
        ranges = -(-many // RANGE_SHARDS)
        due, seed = self.due.tolist(), self.seed

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (i for batch in batches for i in batch.column(0).to_pylist()):
                random = np.random.default_rng([seed, part])
                shards, rows = range(many * part // ranges, many * (part + 1) // ranges), []
                given, end = (np.array([n * at // many for n in due], np.int64) for at in (shards.start, shards.stop))
                left = end - given
                for shard in shards:
                    want = -(-int(left.sum()) // (shards.stop - shard))
                    counts = np.zeros_like(left)
                    while (more := want - int(counts.sum())) > 0:
                        rest = left - counts
                        counts = np.minimum(counts + random.multinomial(more, rest / rest.sum()), left)
                    rows += [(shard, i, int(given[i]), int(counts[i])) for i in np.flatnonzero(counts).tolist()]
                    left, given = left - counts, given + counts
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("shard", "number", "first", "n"), r, strict=True)) for r in rows],
                    pa.schema({"shard": pa.int32(), "number": pa.int32(), "first": pa.int64(), "n": pa.int64()}))

        return self.spark.range(ranges).mapInArrow(draw, "shard int, number int, first bigint, n bigint")

    def slots(self) -> DataFrame:
        """Which block of which source fills each slot of each shard."""
        blocks, seed = self.blocks, self.seed

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                number, place = (batch.column(i).to_numpy() for i in (1, 2))
                size = blocks[number]
                turn = (place // size).astype(np.uint64)
                seeds = mix(np.uint64(seed) * np.uint64(1 << 40) + number.astype(np.uint64) * np.uint64(1 << 20) + turn)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(permuted(place % size, size, seeds))], [*batch.schema.names, "block"])

        return self.shards().select("shard", "number", F.explode(F.sequence("first", F.expr("first + n - 1"))).alias("slot")
                                    ).mapInArrow(choose, "shard int, number int, slot bigint, block bigint")

    def taken(self) -> DataFrame:
        """Every document with its size, its source's size and target, and the words the mix takes of it."""
        length = self.block_words
        uses = self.slots().groupBy("number", "block").agg(F.count("*").alias("uses"))
        parts = self.laid_out(self.sizes).select("doc_id", "size", "number", "start", F.explode(F.expr(
            f"sequence(start div {length}, (start + size - 1) div {length})")).alias("block"))
        words = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * length)
                 - F.greatest(F.col("start"), F.col("block") * length))
        taken = (parts.join(uses, ["number", "block"]).groupBy("doc_id", "number", "start")
                 .agg(F.first("size").alias("size"), F.sum(words * F.col("uses")).alias("taken")))
        none = self._binned(self.sizes).select("doc_id", "number", "size", F.lit(0).cast("bigint").alias("taken"))
        every = self.laid_out(self.sizes).select("doc_id", "number", "start", "size").join(
            taken.select(F.col("doc_id").alias("d"), F.col("number").alias("s"), F.col("start").alias("b"), "taken"),
            F.expr("number = s and start = b"), "left")
        rows = every.select("doc_id", "number", "size", F.coalesce("taken", F.lit(0)).alias("taken")).unionByName(
            none.where("size = 0"))
        return rows.join(F.broadcast(self.sources), "number").select(
            "doc_id", "source", "size", F.col("words").alias("source_size"), "target", "taken")

    def filled(self) -> DataFrame:
        """The mix itself: shard, slot, source, doc_ids and text of each block, in any order.

        The words of a block are joined by spaces and its documents by a blank line.
        """
        length = self.block_words

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = {"number": pa.int32(), "block": pa.int64(), "at": pa.int64(), "doc_id": pa.int64(), "text": pa.string()}
            columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)],
                                              list(kinds))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                # One text at a time: a batch of them and all their pieces would take up much memory.
                for row in zip(*batch.columns, strict=True):
                    number, start, doc_id, text = (value.as_py() for value in row)
                    found, at = _WORD.findall(text), 0
                    while at < len(found):
                        block = (start + at) // length
                        end = min(len(found), (block + 1) * length - start)
                        rows.append((number, block, start + at, doc_id, " ".join(found[at:end])))
                        at = end
                    if len(rows) >= PIECES:
                        yield batch_of(rows)
                        rows = []
                yield batch_of(rows)

        sized = self.docs.withColumn("size", size_of("text"))
        pieces = self.laid_out(sized).select("number", "start", F.col("doc_id").cast("bigint"), "text").mapInArrow(
            cut, "number int, block bigint, at bigint, doc_id bigint, text string")
        blocks = pieces.groupBy("number", "block").agg(
            F.sort_array(F.collect_list(F.struct("at", "doc_id", "text"))).alias("pieces"))
        return (blocks.join(self.slots(), ["number", "block"])
                .join(F.broadcast(self.sources.select("number", "source")), "number")
                .select("shard", "slot", "source", F.col("pieces.doc_id").alias("doc_ids"),
                        F.array_join("pieces.text", "\n\n").alias("text")))


def mixing_report(spark, folder: str) -> DataFrame:
    """How much of every document the mix of all documents takes."""
    return Mixture(spark.read.parquet(f"{folder}/documents.parquet")).taken()
