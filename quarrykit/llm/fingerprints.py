"""Near duplicates by SimHash fingerprints, found with a hierarchical index in Gray order.

A fingerprint has 64 bits; a bit is set if it is set in more than half the hashes of a text's
word shingles.  Texts link where their fingerprints differ in at most four bits.

The index is a tree.  Its top nodes are masked bit patterns: the bits are cut into six bands, and
a node holds all fingerprints that agree in two of them.  Four differences leave two bands
untouched, so that any two linked fingerprints meet under such a node.  Spark deals the top nodes
to tasks.  Below each, fingerprints are sorted by their rank in Gray code, which puts those with
long common patterns side by side.  Runs of neighbours form nodes, runs of nodes form higher
nodes, and each keeps the bits that all its members share.  Two nodes are compared by these
bits alone: the differences add up on the way down, and once there are more than four, all
pairs below are passed over.  So are nodes whose members are already in one component.

Only distinct fingerprints enter the index, and a task returns a few links for each component
instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrykit.llm.components import components
from quarrykit.llm.groups import look_up, meetings
from quarrykit.llm.scratch import saved

#: Words in a shingle, seed of its hash, and bits in which linked fingerprints may differ.
SHINGLE, SEED, DISTANCE = 4, 42, 4
#: First bit of each band; there are two more than there may be differences.
BANDS = (0, 11, 22, 33, 43, 53, 64)
#: Members of a node.
FAN = 4
#: Fingerprints under one top node, and about as many in a task, that are searched at once.
NODE = 200_000
#: Pairs of nodes that are compared at once.
PAIRS = 1 << 16
#: Hashes whose bits are counted at once.
HASHES = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash of a text's shingles of four words, repeats included.

    Only A-Z are lower-cased.  Fewer words make one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - SHINGLE + 1)
    starts = np.concatenate([[0], ends[: n - 1]])
    ends = ends[min(SHINGLE, len(words)) - 1 :] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES):
        part = slice(at, at + HASHES)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED)
                           for a, b in zip(starts[part].tolist(), ends[part].tolist(), strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in Gray code, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


class Forest:
    """Components of numbered items, joined by links that come in arrays."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Join the items of each pair; tells whether that changed anything."""
        changed = False
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return changed
            a, b, changed = a[apart], b[apart], True
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


class Level:
    """One level of the index: the members of each node, and the bits that they share."""

    def __init__(self, first: np.ndarray, ones: np.ndarray, some: np.ndarray, top: np.ndarray):
        #: ``first[i]`` to ``first[i + 1]`` are the members of node i on the level below.
        self.first, self.ones, self.some, self.top = first, ones, some, top
        self.shared = ~(ones ^ some)


def index(values: np.ndarray, top: np.ndarray) -> list[Level]:
    """Index values that are sorted by top node and Gray rank, from single values up to the top nodes."""
    levels = [Level(np.arange(len(values) + 1), values, values, top)]
    while True:
        below = levels[-1]
        start = np.flatnonzero(np.diff(below.top, prepend=below.top[:1] - 1))
        sizes = np.diff(np.append(start, len(below.top)))
        if len(start) == len(below.top):
            return levels
        place = np.arange(len(below.top)) - np.repeat(start, sizes)
        first = np.flatnonzero(place % FAN == 0)
        levels.append(Level(np.append(first, len(below.top)), np.bitwise_and.reduceat(below.ones, first),
                            np.bitwise_or.reduceat(below.some, first), below.top[first]))


def linked(values: np.ndarray, top: np.ndarray) -> np.ndarray:
    """For every value the first one of its component, among those under its top node."""
    levels, forest = index(values, top), Forest(len(values))

    def joined() -> list[np.ndarray]:
        """The component of each node whose members share one, else a number of its own."""
        low = high = forest.root
        out = [low]
        for level in levels[1:]:
            low, high = np.minimum.reduceat(low, level.first[:-1]), np.maximum.reduceat(high, level.first[:-1])
            out.append(np.where(low == high, low, -1))
        return out

    # Neighbours in Gray order settle most components at once.
    for gap in (1, 2):
        a = np.flatnonzero((top[gap:] == top[:-gap]) & (np.bitwise_count(values[gap:] ^ values[:-gap]) <= DISTANCE))
        forest.join(a, a + gap)
    whole = joined()
    roots = np.arange(len(levels[-1].top))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        at, a, b = stack.pop()
        if len(a) > PAIRS:
            stack += [(at, a[PAIRS:], b[PAIRS:]), (at, a[:PAIRS], b[:PAIRS])]
            continue
        level = levels[at]
        differences = np.bitwise_count((level.ones[a] ^ level.ones[b]) & level.shared[a] & level.shared[b])
        open_ = (differences <= DISTANCE) & ((whole[at][a] != whole[at][b]) | (whole[at][a] < 0))
        a, b = a[open_], b[open_]
        if at == 0:
            if forest.join(a, b):
                whole = joined()
            continue
        # Every member of one node meets every member of the other.
        wide, high = np.diff(level.first)[a], np.diff(level.first)[b]
        pair = np.repeat(np.arange(len(a)), wide * high)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
        left = level.first[a][pair] + place // high[pair]
        right = level.first[b][pair] + place % high[pair]
        once = left <= right if at > 1 else left < right
        stack.append((at - 1, left[once], right[once]))
    return forest.root


def _search(table: pa.Table) -> pa.Table:
    """Links from each fingerprint to the first one of its component under each top node of a task."""
    node, part, values = (table[c].to_numpy() for c in ("node", "part", "fingerprint"))
    values = values.view(np.uint64)
    order = np.lexsort((gray_rank(values), part, node))
    node, part, values = node[order], part[order], values[order]
    new = (np.diff(node, prepend=node[:1]) != 0) | (np.diff(part, prepend=part[:1]) != 0)
    first = linked(values, np.cumsum(new))
    apart = first != np.arange(len(first))
    return pa.table({"a": values[apart].view(np.int64), "b": values[first[apart]].view(np.int64)})


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that join each component of distinct fingerprints (column fingerprint: bigint)."""
    patterns = []
    for k, pair in enumerate(combinations(range(len(BANDS) - 1), 2)):
        mask = sum((1 << BANDS[i + 1]) - (1 << BANDS[i]) for i in pair)
        signed = mask - (1 << 64) if mask >> 63 else mask
        patterns.append(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    nodes = saved(fingerprints.select("fingerprint", F.explode(F.array(*patterns)).alias("node")))
    tasks = nodes.count() // NODE + 1
    return (meetings(nodes, "node", "fingerprint", NODE)
            .groupBy(F.pmod(F.xxhash64("node", "part"), F.lit(tasks)).alias("task"))
            .applyInArrow(_search, "a bigint, b bigint").distinct())


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """Columns doc_id, fingerprint (16 hexadecimal digits) and component_id, for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to.  Null and blank texts have
    fingerprint 0 and link like any other.  Rows that repeat an id link by their own texts each; rows
    without an id link too, and have no component_id if no linked row has an id.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = saved(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
                 .mapInArrow(sketch, "doc_id bigint, fingerprint bigint"))
    each = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")))
    found = components(fingerprint_links(each)).withColumnRenamed("node", "fingerprint")
    placed = saved(each.join(found, "fingerprint", "left")
                   .withColumn("component", F.coalesce("component", "fingerprint")))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("members"))
    named = look_up(placed.select("fingerprint", "component", "n"), names, "component", "members")
    return look_up(rows, named.drop("component"), "fingerprint", "n").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_report(spark, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near duplicates."""
    return simhash_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
