"""Find passages of test sets in training texts, also with some words replaced.

A spaced seed hashes a few words of a window and ignores the ones between, so that
a replaced word spoils only the seeds that look at it.  Seeds of the test items
are joined with those of every window of every document; around each hit the
aligned words are then compared one by one.  Items shorter than a window have one
seed of all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarrykit.llm.scratch import saved

#: Positions that each seed looks at; the others may hold any word.
#: Wherever a fifth of an item's words are replaced, one of them fits in nearly all cases.
MASKS = ((0, 1, 4, 6, 7), (0, 2, 3, 4, 7), (1, 2, 3, 5, 6))
SPAN = 8
#: Words compared around a hit, and the share of them that must agree.
WINDOW = 15
AGREE = 0.8
#: Seeds that are broadcast at once; longer lists take several passes over the documents.
PASS_SEEDS = 200_000


def _hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seed(words: str, at: str, mask: tuple[int, ...]) -> str:
    # The words are hashes already; shifts tell their order.
    return "coalesce(" + " ^ ".join(f"shiftleft(get({words}, {at} + {m}), {m})" for m in mask) + ", 0)"


def _windows(table: DataFrame, short: tuple[int, ...] = ()) -> DataFrame:
    """One row for each window of ``words`` and each mask, with the window's place and seed.

    With ``short``, there are also windows of these numbers of words, whose seeds look at every word.
    A window that runs over the end has seed 0.
    """
    masks, span = [*MASKS, *(tuple(range(n)) for n in short)], min([SPAN, *short])
    kinds = len(masks)
    spread = table.withColumn("slot", F.explode(F.expr(
        f"if(size(words) >= {span}, sequence(0, {kinds} * (size(words) - {span} + 1) - 1), array())")))
    at = f"(slot div {kinds})"
    picked = " ".join(f"when {k} then {_seed('words', at, m)}" for k, m in enumerate(masks[1:], 1))
    return spread.withColumn("at", F.expr(f"cast({at} as int)")).withColumn(
        "seed", F.expr(f"case slot % {kinds} {picked} else {_seed('words', at, masks[0])} end")).drop("slot")


def item_seeds(items: DataFrame) -> tuple[DataFrame, tuple[int, ...]]:
    """Distinct seeds of all items, and the lengths of the items shorter than a window.

    Each seed has the words around it, its place among them and the items that share all this.
    """
    hashed = items.select(F.struct("item_id").alias("item"), _hashes(F.col("text")).alias("words"))
    size = F.size("words")
    # At most 7 lengths.
    short = tuple(sorted(r[0] for r in hashed.select(size).where(size.between(1, SPAN - 1)).distinct().collect()))
    start = F.expr(f"greatest(0, least(at - {(WINDOW - SPAN) // 2}, size(words) - {WINDOW}))")
    seeds = (_windows(hashed).withColumn("start", start)
             .select("seed", "item", (F.col("at") - F.col("start")).alias("inset"),
                     F.slice("words", F.col("start") + 1, F.lit(WINDOW)).alias("item_words")))
    for n in short:
        seeds = seeds.unionByName(hashed.where(size == n).select(
            F.expr(_seed("words", "0", tuple(range(n)))).alias("seed"), "item", F.lit(0).alias("inset"),
            F.col("words").alias("item_words")))
    return seeds.groupBy("seed", "inset", "item_words").agg(F.sort_array(F.collect_set("item")).alias("items")), short


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a passage of a test item: doc_id, text_hash, item_id and agreement.

    One row per document and item, with the highest share of agreeing words.  ``text_hash`` is
    xxhash64 of the text; it tells rows with equal ids apart.  Case and ASCII punctuation do not
    count.  Nulls are empty texts; an item without words finds nothing.  Items shorter than the
    window are compared as a whole; those of fewer than 8 words must occur word for word.
    """
    seeds, short = item_seeds(items)
    # Items that share a passage travel through the join as one number.
    seeds = saved(seeds.withColumn("sharing", F.xxhash64("items")))
    sharing = seeds.select("sharing", F.explode("items").alias("item")).distinct().select("sharing", "item.item_id")
    seeds = seeds.drop("items")
    passes = -(-seeds.count() // PASS_SEEDS)
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _hashes(F.col("text")).alias("words"))
    # Plain comparisons keep the join within generated code, which holds one window at a time.  They
    # are filtered after the aggregate, or they would become part of the join's inner loop.
    same = " + ".join(f"if(get(words, at - inset + {i}) = get(item_words, {i}), 1, 0)" for i in range(WINDOW))
    hits = None
    for k in range(max(passes, 1)):
        # About PASS_SEEDS rows at most: equal shares by hash of a counted list.
        part = seeds if passes <= 1 else seeds.where(F.pmod(F.col("seed"), F.lit(passes)) == k)
        found = (_windows(words, short).join(F.broadcast(part), "seed")
                 .withColumn("agreement", F.expr(f"({same}) / size(item_words)"))
                 .groupBy("doc_id", "text_hash", "sharing").agg(F.max("agreement").alias("agreement")))
        hits = found if hits is None else hits.unionByName(found)
    return (hits.where(F.col("agreement") >= AGREE).join(sharing, "sharing")
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("agreement").alias("agreement")))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of a test item, with their columns as they are."""
    leaks = find_leaks(docs, items).select(F.col("doc_id").alias("leaked"), F.col("text_hash").alias("leak")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaked"])
                     & (F.xxhash64(docs["text"]) == leaks["leak"]), "left_anti")


def leak_report(spark, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
