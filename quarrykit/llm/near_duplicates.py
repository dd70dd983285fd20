"""Exact similarity join of texts on sets of word shingles, and its components.

Two texts link when their sets' Jaccard similarity is at least 0.8.  Then at most a
fifth of either set is missing in the other, which the index uses.  Shingles are
ordered by class, the rare ones first:

* A shingle that only one text has cannot match; it just uses up a part of the fifth.
* Rare shingles are indexed one by one, those of fewest texts first, until more than a fifth of the set is passed.
* If the rare ones do not suffice, the prefix extends into the frequent shingles, and
  pairs of them are indexed.  They are dealt to cells by hash and paired within cells;
  the prefix is so long that, whatever fifth is missing, two of one cell are left.

Texts under a common index entry form candidate groups, by way of the entry's smallest
text rather than all its pairs.  Within a group the sets are compared exactly.  A search
from text to text compares each only with those not yet reached, so that a large group of
near copies costs far less than all its pairs.  Groups too large for a task are searched in
blocks around shared pivots; what the pivots do not reach is compared with every block, or, where
that is much, with the texts that share an index entry with it.

The texts are read once.  Shingles travel as packed arrays of 6 bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrykit.llm.components import components
from quarrykit.llm.groups import meetings
from quarrykit.llm.scratch import saved
from quarrykit.llm.words import mix, shingles, words

#: Words in a shingle.
SHINGLE = 5
#: A shingle in more texts than this is frequent.
RARE = 32
#: Shingles that a task gathers before it deals them out, and texts (numbered in 16 bits).
SHEET_SHINGLES, SHEET_ROWS = 500_000, 60_000
#: Documents for each bucket of shingles.
BUCKET_DOCS = 1000
#: Texts compared by one task at once.
GROUP = 512
PIVOTS = 64

TEXT_ROW = np.dtype([("doc_id", "i8"), ("text_hash", "i8"), ("set_a", "u8"), ("set_b", "u8"), ("size", "i8"), ("no_id", "i8")])


def _frame(kinds: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    return pa.table({n: pa.array(c, t) for (n, t), c in zip(kinds.items(), columns, strict=True)})


#: What a row of packed arrays holds on its way to a bucket: texts or shingles to classify.  A negative
#: number stands for frequent shingles of bucket -1, -2, ... that stay with their sheet.
TEXTS, OPEN = 0, 1
#: Kinds of shared shingles: frequent ones, or from RAREST on rare ones, whose number of texts is at most 2, 4, 8, ...
MANY, RAREST = 2, 3


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds ``values[cuts[i]:cuts[i + 1]]``."""
    offsets = (cuts * values.itemsize).astype("i8")
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values).view("u1"))]).cast(pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in a row, and the number of values in each of its rows."""
    column = pa.concat_arrays([pa.array([], pa.large_binary()), *column.cast(pa.large_binary()).chunks])
    offsets = np.frombuffer(column.buffers()[1], "i8")[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, kind), np.zeros(len(column), int)
    data = np.frombuffer(column.buffers()[2], "u1")[offsets[0] : offsets[-1]]
    return data.view(kind), np.diff(offsets) // np.dtype(kind).itemsize


def _dealt(bucket: np.ndarray, sheet: int, kind: np.ndarray, low: np.ndarray, low_cuts: np.ndarray,
           row: np.ndarray, row_cuts: np.ndarray) -> pa.Table:
    return pa.table({"bucket": pa.array(bucket, pa.int32()), "sheet": pa.array(np.full(len(bucket), sheet), pa.int64()),
                     "kind": pa.array(kind, pa.int32()), "low": _packed(low, low_cuts), "row": _packed(row, row_cuts)})


def _deal(buckets_bits: int):
    """Cut texts into shingles and deal these to buckets by hash; texts go with their sheet."""
    shift = np.uint64(64 - buckets_bits)

    def sheet_rows(sheet: int, texts: np.ndarray, hashes: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(hashes)
        hashes, rows = hashes[order], rows[order]
        low = (hashes >> np.uint64(32 - buckets_bits)).astype("u4")
        cuts = np.searchsorted(hashes >> shift, np.arange((1 << buckets_bits) + 1))
        # A shingle in many of these texts is frequent for sure: the bucket only needs to learn that.
        start = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
        place = np.arange(len(hashes)) - np.repeat(start, np.diff(np.append(start, len(hashes))))
        sure = place > RARE
        buckets = np.arange(1 << buckets_bits)
        # Frequent shingles stay on the sheet's side; their bucket number rides along.
        parts = [_dealt(np.array([sheet % len(buckets)]), sheet, np.array([TEXTS]), np.zeros(0, "u4"), np.zeros(2, int),
                        texts, np.array([0, len(texts)]))]
        for of, to, kind in ((~sure, buckets, np.full(len(buckets), OPEN)), (sure, (sheet + buckets) % len(buckets), -buckets - 1)):
            at = np.append(0, np.cumsum(of))[cuts]
            part = _dealt(to, sheet, kind, low[of], at, rows[of], at)
            parts.append(part.filter(pa.array(np.diff(at) > 0)))
        return pa.concat_tables(parts).combine_chunks().to_batches()[0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sheet = TaskContext.get().partitionId() << 24
        texts, held, rows, size, count = [], [], [], 0, 0
        for batch in (b.slice(at, SHEET_ROWS) for b in batches for at in range(0, b.num_rows, SHEET_ROWS)):
            ids = batch.column(0)
            for found in words(batch.column(2)):
                hashes, row = shingles(found, SHINGLE)
                order = np.lexsort((hashes, row))
                hashes, row = hashes[order], row[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
                hashes, row = hashes[new], row[new]
                n = len(found.starts) - 1
                part = np.zeros(n, TEXT_ROW)
                own = ids.slice(found.first, n)
                part["doc_id"] = own.fill_null(0).to_numpy()
                part["text_hash"] = batch.column(1).slice(found.first, n).to_numpy()
                part["no_id"] = own.is_null().to_numpy(zero_copy_only=False)
                part["size"] = np.bincount(row, minlength=n)
                np.add.at(part["set_a"], row, mix(hashes))
                np.add.at(part["set_b"], row, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
                if count and (size + len(hashes) > SHEET_SHINGLES or count + n > SHEET_ROWS):
                    yield sheet_rows(sheet, *map(np.concatenate, (texts, held, rows)))
                    sheet, texts, held, rows, size, count = sheet + 1, [], [], [], 0, 0
                texts.append(part)
                held.append(hashes)
                rows.append((row + count).astype("u2"))
                size, count = size + len(hashes), count + n
        if count:
            yield sheet_rows(sheet, *map(np.concatenate, (texts, held, rows)))

    return deal


def _shared(sheet: np.ndarray, bucket: np.ndarray, low: pa.Array, row: pa.Array, kinds: pa.Array) -> pa.Table:
    return pa.table({"sheet": pa.array(sheet, pa.int64()), "bucket": pa.array(bucket, pa.int32()),
                     "low": low, "row": row, "kinds": kinds})


def _classify(table: pa.Table) -> pa.Table:
    """Drop the shingles of a bucket that one text has; tell rare ones from frequent ones.

    A large corpus has many sheets, each with few shingles in a bucket, so all are handled at once.
    """
    bucket, kind, sheet = table["bucket"][0].as_py(), table["kind"].to_numpy(), table["sheet"].to_numpy()
    # Texts and frequent shingles only pass through; texts have bucket -1 and no kinds.
    through = table.filter(pa.array(kind != OPEN)).combine_chunks()
    passing = kind[kind != OPEN]
    _, lengths = _unpacked(through["low"], "u4")
    cuts = np.append(0, np.cumsum(lengths))
    out = [_shared(sheet[kind != OPEN], np.where(passing == TEXTS, -1, -passing - 1), through["low"], through["row"],
                   _packed(np.full(cuts[-1], MANY, "u1"), cuts))]
    given = table.filter(pa.array(kind == OPEN))
    low, lengths = _unpacked(given["low"], "u4")
    if len(low):
        row, sheet = _unpacked(given["row"], "u2")[0], np.repeat(sheet[kind == OPEN], lengths)
        order = np.argsort(low, kind="stable")
        low, row, sheet = low[order], row[order], sheet[order]
        start = np.flatnonzero(np.diff(low, prepend=~low[:1]) != 0)
        runs = np.diff(np.append(start, len(low)))
        count = np.repeat(runs, runs)
        low, row, sheet, count = (x[count > 1] for x in (low, row, sheet, count))
        kinds = np.where(count > RARE, MANY, RAREST + np.ceil(np.log2(np.maximum(count, 2))).astype(int) - 1).astype("u1")
        order = np.argsort(sheet, kind="stable")
        some, at = np.unique(sheet[order], return_index=True)
        cuts = np.append(at, len(order))
        out.append(_shared(some, np.full(len(some), bucket), *(_packed(x[order], cuts) for x in (low, row, kinds))))
    return pa.concat_tables(out)


def _cells(size: int) -> set[int]:
    """Numbers of cells under which a set is indexed; sets that can link share at least one."""
    return {1 << max(0, int(n).bit_length() - 3) for n in (size, size * 5 // 4)}


def signatures(size: int, rare: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Index entries of a set of ``size`` shingles, given those that it shares with others.

    The rare ones come in the common order, those of fewest texts first.
    """
    spare = size // 5 - (size - len(rare) - len(frequent))
    if spare < 0:
        return np.zeros(0, np.uint64)
    found = [rare[: spare + 1]]
    spare -= len(rare)
    if spare >= 0:
        frequent = np.sort(frequent)
        for cells in _cells(size):
            prefix = frequent[: spare + cells + 1]
            cell = mix(prefix) % np.uint64(cells)
            order = np.argsort(cell, kind="stable")
            prefix, cell, gap = prefix[order], cell[order], 1
            while (same := cell[gap:] == cell[: len(cell) - gap]).any():
                found.append(mix(prefix[:-gap][same] * np.uint64(3) + prefix[gap:][same] + np.uint64(cells)))
                gap += 1
    return np.concatenate(found)


def _gather(table: pa.Table) -> pa.Table:
    """Put a sheet's texts together again: their shared shingles and index entries."""
    bucket = table["bucket"].to_numpy()
    texts = np.frombuffer(table.filter(pa.array(bucket < 0))["row"][0].as_py(), TEXT_ROW)
    table = table.filter(pa.array(bucket >= 0))
    low, lengths = _unpacked(table["low"], "u4")
    hashes = low.astype(np.uint64) | np.repeat(bucket[bucket >= 0].astype(np.uint64) << np.uint64(32), lengths)
    rows, kinds = _unpacked(table["row"], "u2")[0].astype(np.int64), _unpacked(table["kinds"], "u1")[0]
    order = np.lexsort((hashes, kinds, rows))
    hashes, rows, kinds = hashes[order], rows[order], kinds[order]
    starts = np.searchsorted(rows, np.arange(len(texts) + 1))
    out = []
    for i, text in enumerate(texts.tolist()):
        doc_id, text_hash, set_a, set_b, size, no_id = text
        part = slice(starts[i], starts[i + 1])
        of, entries = hashes[part], None
        if size and size - len(of) <= size // 5:
            many = kinds[part] == MANY
            entries = signatures(size, of[~many], of[many])
        out.append((None if no_id else doc_id, text_hash, set_a.to_bytes(8, "little") + set_b.to_bytes(8, "little"), size,
                    None if entries is None else of.tobytes(),
                    None if entries is None else entries.view(np.int64)))
    return _frame({"doc_id": pa.int64(), "text_hash": pa.int64(), "same": pa.binary(), "size": pa.int64(), "shared": pa.binary(),
                   "entries": pa.list_(pa.int64())}, out)


def linked(sizes: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Label the components of some sets under the link rule by their first member."""
    label = np.full(len(sets), -1)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    lengths = np.array([len(s) for s in sets])
    starts = np.cumsum(lengths) - lengths
    mine = np.zeros(shingle.max(initial=-1) + 1, bool)
    left, flat, heads = np.arange(len(sets)), shingle, starts
    for first in range(len(sets)):
        if label[first] >= 0:
            continue
        label[first], reached = first, [first]
        while reached:
            at = reached.pop()
            open_ = label[left] < 0
            if not open_.any():
                break
            if open_.sum() * 2 < len(left):
                # Look only at what is not yet reached.
                left = left[open_]
                flat = np.concatenate([shingle[starts[i] : starts[i] + lengths[i]] for i in left])
                heads = np.cumsum(lengths[left]) - lengths[left]
                open_ = np.ones(len(left), bool)
            own = shingle[starts[at] : starts[at] + lengths[at]]
            mine[own] = True
            both = np.add.reduceat(mine[flat].astype(np.int64), heads)
            mine[own] = False
            near = left[open_ & (100 * both >= 80 * (sizes[at] + sizes[left] - both))]
            label[near] = first
            reached += near.tolist()
    return label


def _compare(table: pa.Table) -> pa.Table:
    """Links from each text of a group to the first text of its component."""
    table = table.sort_by("text").combine_chunks()
    ids = table["text"].to_numpy()
    keep = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    sets = [np.frombuffer(table["shared"][int(i)].as_py(), np.uint64) for i in keep]
    label = linked(table["size"].to_numpy()[keep], sets)
    return pa.table({"a": ids[keep], "b": ids[keep][label]})


def unsettled(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Deal texts (text, part, size, shared) to tasks, so that any two of different parts that share an entry meet.

    A chain of entries can hold a large share of a corpus together, though hardly any of its texts are
    alike.  An entry itself has few texts, so this grows with the texts and not with their pairs.  Entries of one
    part have nothing left to join, and entries of the same texts count once.
    """
    found = entries.join(texts.select("text", F.col("part").alias("joined")), "text")
    same = F.struct(F.count("*"), F.bit_xor(F.xxhash64("text")), F.bit_xor(F.xxhash64(F.lit(1), F.col("text"))))
    open_ = (found.groupBy("entry").agg(same.alias("same"), F.min("joined").alias("least"), F.max("joined").alias("most"))
             .where("least != most").groupBy("same").agg(F.min("entry").alias("entry")))
    shared = found.select("entry", "text").join(open_.select("entry"), "entry")
    return meetings(shared, "entry", "text", GROUP).join(texts.select("text", "size", "shared"), "text")


def _links(texts: DataFrame) -> DataFrame:
    """Links that join each component of ``texts`` (text, size, shared, entries), directly or not."""
    entries = saved(texts.select("text", F.explode("entries").alias("entry")).distinct())
    hubs = entries.groupBy("entry").agg(F.min("text").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = components(entries.join(hubs.select("entry", "hub"), "entry").where("text != hub")
                      .select(F.col("text").alias("a"), F.col("hub").alias("b")))
    sizes = near.groupBy("component").agg(F.count("*").alias("members"))
    grouped = saved(near.join(sizes, "component").join(
        texts.select("text", "size", "shared"), F.col("node") == F.col("text")).drop("node"))

    def compare(groups: DataFrame, *keys: str) -> DataFrame:
        return groups.select(*keys, "text", "size", "shared").groupBy(*keys).applyInArrow(_compare, "a bigint, b bigint")

    links = compare(grouped.where(F.col("members") <= GROUP), "component")
    large = grouped.where(F.col("members") > GROUP)
    if large.isEmpty():
        return links
    # Blocks of about half a group each, with the same few pivots in every block of a group.
    blocks = F.ceil(F.col("members") / (GROUP // 2)).cast("int")
    block = F.pmod(F.xxhash64("text"), blocks).cast("int")
    pivot = F.pmod(F.xxhash64(F.lit(1), F.col("text")), F.col("members")) < PIVOTS
    dealt = large.withColumn("block", F.explode(F.when(pivot, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(block))))
    first = saved(compare(dealt, "component", "block"))
    reached = components(first).select("node", F.col("component").alias("part"))
    placed = saved(large.join(reached, F.col("text") == F.col("node")).drop("node"))
    parts = placed.groupBy("component", "part").agg(F.count("*").alias("n"))
    main = parts.groupBy("component").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.max("n").alias("most"))
    rest = placed.join(main, "component").where("part != main")
    if rest.isEmpty():
        return links.union(first)
    # Where little is outside the largest part of its group, it meets every block of the group.
    outside = F.col("members") - F.col("most")
    sets = F.ceil(outside / (GROUP // 2)).cast("int")
    mixed = saved(placed.join(main, "component").where(outside > GROUP).select("text", "part", "size", "shared"))
    third = compare(unsettled(mixed, entries), "entry", "part")
    chunks = main.join(sizes, "component").where(outside <= GROUP).select(F.col("component").alias("of"), sets.alias("sets"), blocks.alias("blocks"))
    rest = rest.join(chunks, F.col("component") == F.col("of")).withColumn(
        "chunk", F.pmod(F.xxhash64(F.lit(2), F.col("text")), F.col("sets")).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    every = placed.join(chunks, F.col("component") == F.col("of")).withColumn("block", block).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("sets") - 1)))
    columns = ["component", "block", "chunk", "text", "size", "shared"]
    second = compare(rest.select(columns).union(every.select(columns)), "component", "block", "chunk")
    return links.union(first).union(second).union(third)


def _placed(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, text_hash (xxhash64 of the text), size, component and the component's smallest id.

    Sets of shingles link, whatever the ids of their rows; a component goes by a hash of one of its
    sets.  Rows without words have none.
    """
    bits = max(4, int(docs.count() / BUCKET_DOCS).bit_length())
    kinds = "bucket int, sheet bigint, kind int, low binary, row binary"
    found = saved(docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text"), "text").mapInArrow(_deal(bits), kinds)
                  .groupBy("bucket").applyInArrow(_classify, "sheet bigint, bucket int, low binary, row binary, kinds binary")
                  .groupBy("sheet").applyInArrow(_gather, "doc_id bigint, text_hash bigint, same binary, size bigint, "
                                                          "shared binary, entries array<bigint>")
                  .withColumn("text", F.xxhash64("same")).drop("same"))
    texts = found.where("entries is not null").select("text", "size", "shared", "entries").dropDuplicates(["text"])
    whole = components(_links(saved(texts)).where("a != b"))
    parts = (found.where("size > 0").groupBy("text").agg(F.min("doc_id").alias("least"))
             .join(whole, F.col("text") == F.col("node"), "left")
             .select(F.col("text").alias("set"), F.coalesce("component", "text").alias("component"), "least"))
    names = parts.groupBy("component").agg(F.min("least").alias("least_id"))
    return found.select("doc_id", "text_hash", "size", F.when(F.col("size") > 0, F.col("text")).alias("text")).join(
        parts.drop("least").join(names, "component"), F.col("text") == F.col("set"), "left").drop("text", "set")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_shingles and component_id, the smallest id that links lead to.

    Words are compared without regard to the case of A-Z.  A text of fewer than five words is one
    shingle; null and blank texts have none and link with nothing.  Rows that repeat an id link by
    their own texts each; rows without an id link too, and have no component_id if no linked row has an id.
    """
    return _placed(docs).select("doc_id", F.col("size").alias("n_shingles"),
                                F.coalesce("least_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each component, that of the smallest id, and all rows without words; columns as they are.

    Of rows that repeat both id and text, any one stays.  Rows without an id come last.
    """
    rows = (_placed(docs).where("component is not null").groupBy("component", "doc_id", "text_hash")
            .agg(F.count("*").alias("n")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    rows = saved(rows.select("component", "n", order.alias("place")))
    first = rows.groupBy("component").agg(F.min("place").alias("first"))
    # Rows that go, and among them those of which one returns.
    extra = saved(rows.join(first, "component").select(
        F.col("place.doc_id").alias("extra"), F.col("place.text_hash").alias("extra_hash"),
        (F.col("place") == F.col("first")).alias("returns"), "n").where("n > 1 or not returns").drop("n"))
    same = docs["doc_id"].cast("bigint").eqNullSafe(extra["extra"]) & (F.xxhash64(docs["text"]) == extra["extra_hash"])
    kept = docs.join(extra, same, "left_anti")
    again = extra.where("returns")
    if again.isEmpty():
        return kept
    return kept.union(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its component."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
