"""Bag-of-words weighting: stop words, term and document frequencies, TF-IDF.

TF is a raw count per (document, token) and IDF is ``N / df`` with no
logarithm or smoothing, where N counts every document, with or without
tokens.  Everything is computed in long form (one row per document and token)
with grouped aggregates, so no per-document token list is ever required and a
hot token is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarrykit.functions.text import tokenize

#: A token is frequent if more than one in so many documents has it.
FREQUENT = 2000


def with_tokens(records: DataFrame, unicode: bool = False, text: str = "text") -> DataFrame:
    """Add ``tokens``: lower-cased word pieces of the text, order and repeats kept."""
    return records.withColumn("tokens", tokenize(F.col(text), unicode))


def dealt(records: DataFrame, total: int, *key: str, size: int = 10_000) -> DataFrame:
    """Deal records by a key to tasks of about ``size`` each, however many there are; ``total`` is their number.

    A text has many more tokens than bytes in its file, and nearly every pair of document and token is
    distinct.  Tasks the size of a file split would hold gigabytes of them.  Later steps by the same
    key find the texts in place and shuffle no tokens.
    """
    return records.repartition(max(records.sparkSession.sparkContext.defaultParallelism, -(-total // size)), *key)


def without_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``token`` is a stop word.

    One anti join for a list of any length; Spark broadcasts the list where it is small.
    """
    listed = stop_words.select(F.col("word").alias("stop"))
    return tokens.join(listed, F.col("token") == F.col("stop"), "left_anti")


def remove_stop_words(tokenized: DataFrame, stop_words: DataFrame, key: list[str],
                      count_removed: bool = False) -> DataFrame:
    """Drop tokens equal to a stop word, keeping the others in order with repeats.

    ``key`` names the columns that tell the rows apart.  Tokens are looked up one by one and
    gathered again per row, so a table that is already partitioned by the key is not shuffled.
    """
    listed = stop_words.select(F.col("word").alias("stop")).distinct()
    others = [c for c in tokenized.columns if c not in [*key, "tokens"]]
    each = (tokenized.select(*key, *others, F.posexplode_outer("tokens").alias("pos", "token"))
            .join(listed, F.col("token") == F.col("stop"), "left"))
    kept = F.when(F.col("stop").isNull() & F.col("token").isNotNull(), F.struct("pos", "token"))
    gathered = F.transform(F.array_sort(F.collect_list(kept)), lambda s: s["token"])
    aggs = [*[F.first(c).alias(c) for c in others], gathered.alias("tokens")]
    if count_removed:
        aggs.append(F.count("stop").cast("int").alias("n_removed"))
    return each.groupBy(*key).agg(*aggs)


def merge_corpus(records: DataFrame, order: list[str]) -> DataFrame:
    """One row per doc_id: its record count and the records' tokens concatenated
    in the given record order (repeats kept)."""
    parts = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col("tokens"))))
    return records.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.flatten(F.transform(parts, lambda s: s["tokens"])).alias("tokens"))


def term_frequency(tokenized: DataFrame, stop_words: DataFrame | None = None) -> DataFrame:
    """One row per document and distinct token: raw occurrence count ``tf``, stop words left out.

    TF and DF of a plan derive from this table and read the same columns, so that Spark
    tokenizes and shuffles the corpus once for both.
    """
    tokens = tokenized.select("doc_id", F.explode("tokens").alias("token"))
    if stop_words is not None:
        tokens = without_stop_words(tokens, stop_words)
    return tokens.groupBy("doc_id", "token").agg(F.count("token").alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """One row per token: number of documents holding it."""
    return tf.groupBy("token").agg(F.count("tf").alias("df"))


def document_sizes(tokenized: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per document: ``n_records``, and ``has_tokens`` if any token is no stop word."""
    stops = stop_words.select(F.col("word").alias("stop"))
    tokens = tokenized.select("doc_id", F.posexplode_outer("tokens").alias("pos", "token"))
    return tokens.join(stops, F.col("token") == F.col("stop"), "left").groupBy("doc_id").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_records"),
        F.bool_or(F.col("token").isNotNull() & F.col("stop").isNull()).alias("has_tokens"))


def document_count(records: DataFrame) -> Column:
    """Scalar-subquery column: N, the number of distinct documents, with or without tokens."""
    return records.select(F.count_distinct("doc_id")).scalar()


def idf(df: DataFrame, n_docs: Column) -> DataFrame:
    """``idf = N / df`` per token."""
    return df.withColumn("idf", n_docs.cast("double") / F.col("df"))


def tfidf(tf: DataFrame, idf_table: DataFrame) -> DataFrame:
    """Join TF to IDF on token; ``tfidf = tf * idf``.

    A large vocabulary does not fit a broadcast, but its frequent tokens do, and they make up most of the
    corpus.  There are at most ``FREQUENT`` times as many of them as tokens in a document.  Only pairs of the
    other tokens are shuffled, so no task gets all pairs of a very common token.
    """
    frequent = F.col("idf") < FREQUENT
    common = F.broadcast(idf_table.where(frequent))
    others = tf.join(common.select("token"), "token", "left_anti").join(idf_table.where(~frequent), "token")
    return (tf.join(common, "token").unionByName(others)
            .select("doc_id", "token", "tf", "df", "idf",
                    (F.col("tf") * F.col("idf")).alias("tfidf")))


def tfidf_maps(weights: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per document: number of distinct tokens and a token-to-weight map
    (empty for a document without tokens)."""
    maps = weights.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("token", "tfidf"))).alias("weights"))
    empty = F.create_map().cast("map<string,double>")
    return (documents.select("doc_id").join(maps, "doc_id", "left")
            .select("doc_id", F.coalesce(F.size("weights"), F.lit(0)).cast("int").alias("n_terms"),
                    F.coalesce("weights", empty).alias("weights")))


def top_terms(weights: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-weighted tokens of every document (ties by token)."""
    w = Window.partitionBy("doc_id").orderBy(F.col("tfidf").desc(), F.col("token").asc())
    return (weights.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("doc_id", "rank", "token", "tfidf"))


def feed_likeness(records: DataFrame, stop_words: DataFrame, first: str, second: str) -> DataFrame:
    """Documents that both feeds carry, with the cosine of their two TF-IDF vectors.

    Expects records with source, doc_id and tokens.  A document's vector in a feed holds the tokens
    of its records there, weighted by the idf of all records.  N is a factor of every weight
    and cancels, so 1 / df stands for the idf.  The similarity is 0 without a shared token and null
    where a feed has no tokens of the document.  Feeds meet on equal ids only, never pair by pair.
    """
    source = F.col("source")
    both = (records.groupBy("doc_id").agg(F.bool_or(source == first).alias("a"), F.bool_or(source == second).alias("b"))
            .where("a and b").select("doc_id"))
    tokens = without_stop_words(records.select("source", "doc_id", F.explode("tokens").alias("token")), stop_words)
    terms = tokens.groupBy("doc_id", "token").agg(F.count_if(source == first).alias("in_first"),
                                                  F.count_if(source == second).alias("in_second"))
    df = terms.groupBy("token").agg(F.count("in_first").alias("df"))
    a, b = F.col("in_first") / F.col("df"), F.col("in_second") / F.col("df")
    sums = (terms.join(both, "doc_id", "left_semi").join(df, "token").groupBy("doc_id")
            .agg(F.sum(a * b).alias("ab"), F.sum(a * a).alias("aa"), F.sum(b * b).alias("bb")))
    cosine = F.least(F.col("ab") / (F.sqrt("aa") * F.sqrt("bb")), F.lit(1.0))
    return both.join(sums, "doc_id", "left").select(
        "doc_id", F.when((F.col("aa") > 0) & (F.col("bb") > 0), cosine).alias("similarity"))


def likely_pairs(one: DataFrame, other: DataFrame, least: float) -> DataFrame:
    """The pairs (one, other) that can be the best match of ``one`` and reach the cosine ``least``.

    Expects the tokens of unit vectors: one, token, a, reach and other, token, b, reach, where reach is the
    squared length of the vector up to and with this token, the most frequent tokens first.
    """
    cut = least / 2
    telling = F.col("reach") >= cut * cut * (1 - 1e-6)
    known = (one.where(telling).drop("reach").join(other.where(telling).drop("reach"), "token").groupBy("one", "other")
             .agg(F.sum(F.col("a") * F.col("b")).alias("known")).where(F.col("known") >= (least - cut) * (1 - 1e-6)))
    most = F.max("known").over(Window.partitionBy("one"))
    return known.withColumn("most", most).where(F.col("known") >= F.col("most") - cut * (1 + 1e-6)).select("one", "other")


def closest_documents(records: DataFrame, stop_words: DataFrame, of: str, among: str,
                      least: float = 0.1) -> DataFrame:
    """For every document of feed ``of`` the most alike one of feed ``among``: one, other, similarity.

    Vectors are those of ``feed_likeness`` and similarity is their cosine; below ``least`` there is no
    row.  Similarities that agree in 9 decimals tie, and the first id wins.

    Each vector is cut where its most frequent tokens, taken together, are shorter than half of ``least``.
    The tokens left of both vectors then give the cosine of a pair up to that half.  Only pairs that
    can still be the best match of their document are compared on all their tokens, as there may be very
    many pairs and each has many tokens.  Documents with equal vectors count as one.
    """
    tokens = without_stop_words(records.where(F.col("source").isin(of, among)).select(
        "source", "doc_id", F.explode("tokens").alias("token")), stop_words)
    terms = tokens.groupBy("source", "doc_id", "token").agg(F.count("token").alias("tf"))
    df = terms.groupBy("token").agg(F.count_distinct("doc_id").alias("df"))
    weighted = terms.join(df, "token").withColumn("w", F.col("tf") / F.col("df"))
    vectors = weighted.groupBy("source", "doc_id").agg(
        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"),
        F.struct(F.bit_xor(F.xxhash64("token", "tf")), F.bit_xor(F.xxhash64("tf", "token"))).alias("same"))
    single = vectors.groupBy("source", "same").agg(F.min("doc_id").alias("doc_id"), F.first("length").alias("length"))
    # The most frequent tokens first: how long is the vector up to and with this one?
    so_far = Window.partitionBy("source", "doc_id").orderBy(F.desc("df"), F.desc("token")).rowsBetween(
        Window.unboundedPreceding, 0)
    unit = (weighted.join(single, ["source", "doc_id"]).withColumn("w", F.col("w") / F.col("length"))
            .withColumn("reach", F.sum(F.col("w") * F.col("w")).over(so_far)))
    one = unit.where(F.col("source") == of).select(F.col("doc_id").alias("one"), "token", F.col("w").alias("a"), "reach")
    other = unit.where(F.col("source") == among).select(F.col("doc_id").alias("other"), "token", F.col("w").alias("b"), "reach")
    pairs = likely_pairs(one, other, least)
    likeness = (pairs.join(one.drop("reach"), "one").join(other.drop("reach"), ["other", "token"])
                .groupBy("one", "other").agg(F.least(F.sum(F.col("a") * F.col("b")), F.lit(1.0)).alias("similarity"))
                .where(F.col("similarity") >= least))
    best = likeness.groupBy("one").agg(F.min(F.struct(
        (-F.round("similarity", 9)).alias("order"), "other", "similarity")).alias("best"))
    found = single.where(F.col("source") == of).join(best, F.col("doc_id") == F.col("one")).select("same", "best")
    return vectors.where(F.col("source") == of).join(found, "same").select(
        F.col("doc_id").alias("one"), F.col("best.other").alias("other"), F.col("best.similarity").alias("similarity"))


def phrases(tokenized: DataFrame, stop_words: DataFrame, least: int = 5, score: float = 10.83) -> DataFrame:
    """Pairs of neighbouring tokens that are no chance meeting: first, second, n and score.

    ``score`` is the log-likelihood ratio of the pair's two-by-two table: first token or not, second token
    or not, over all pairs.  10.83 is the chi-square value that chance exceeds once in a thousand.  Pairs
    with a stop word are left out, and do not make their neighbours adjacent.
    """
    size = F.size("tokens")
    follower = F.slice("tokens", F.lit(2), F.greatest(size - 1, F.lit(0)))
    pairs = tokenized.select(F.inline(F.arrays_zip(F.col("tokens").alias("first"), follower.alias("second")))).where(
        F.col("second").isNotNull())
    for side in ("first", "second"):
        listed = stop_words.select(F.col("word").alias("stop"))
        pairs = pairs.join(listed, F.col(side) == F.col("stop"), "left_anti")
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    firsts = counts.groupBy("first").agg(F.sum("n").alias("row"))
    seconds = counts.groupBy("second").agg(F.sum("n").alias("column"))
    total = counts.agg(F.sum("n")).scalar().cast("double")
    table = counts.where(F.col("n") >= least).join(firsts, "first").join(seconds, "second").withColumn("total", total)
    n, row, column, every = (F.col(c).cast("double") for c in ("n", "row", "column", "total"))
    cells = [(n, row, column), (row - n, row, every - column), (column - n, every - row, column),
             (every - row - column + n, every - row, every - column)]
    ratio = 2 * sum((F.when(k > 0, k * F.ln(k * every / (r * c))).otherwise(0.0) for k, r, c in cells), F.lit(0.0))
    return (table.withColumn("score", ratio).where((n > row * column / every) & (F.col("score") >= score))
            .select("first", "second", "n", "score"))


def idf_histogram(idf_table: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of idf values, one observation per token.

    Bin b = min(floor((v - lo) / (hi - lo) * bins), bins - 1), so the maximum
    lands in the last bin; a zero range is widened by 0.5 on each side.  Every
    bin is reported, empty ones with a count of 0.
    """
    bounds = idf_table.agg(F.min("idf").alias("lo0"), F.max("idf").alias("hi0"))
    flat = F.col("lo0") == F.col("hi0")
    bounds = bounds.select(F.when(flat, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                           F.when(flat, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    # one plan: the bounds subquery and the binning share the idf shuffle
    both = bounds.select(F.struct("lo", "hi")).scalar()
    lo, hi = both["lo"], both["hi"]
    b = F.least(F.floor((F.col("idf") - lo) / (hi - lo) * F.lit(bins)), F.lit(bins - 1))
    counts = idf_table.groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n_tokens"))
    edges = bounds.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi")
    return (edges.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(bins))
                    .alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * (F.col("hi") - F.col("lo")) / F.lit(bins))
                    .alias("upper"),
                    F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens")))


def corpus_sizes_by_stage(tokenized: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Rows 'raw' and 'filtered': documents, tokens, distinct tokens and
    document-token pairs, before and after stop-word removal, in one pass."""
    stop = stop_words.select(F.col("word").alias("token"), F.lit(True).alias("stop")).distinct()
    marked = term_frequency(tokenized).join(stop, "token", "left").fillna(False, ["stop"])
    per_token = (marked.groupBy("token", "stop")
                 .agg(F.sum("tf").alias("n_tokens"), F.count(F.lit(1)).alias("n_pairs")))
    keep = ~F.col("stop")
    sizes = per_token.agg(
        F.count(F.lit(1)).alias("d_raw"), F.count_if(keep).alias("d_filtered"),
        F.sum("n_tokens").alias("t_raw"), F.sum(F.when(keep, F.col("n_tokens"))).alias("t_filtered"),
        F.sum("n_pairs").alias("p_raw"), F.sum(F.when(keep, F.col("n_pairs"))).alias("p_filtered"))
    n_docs = document_count(tokenized)
    zero = F.lit(0).cast("bigint")
    rows = [F.struct(F.lit(stage).alias("stage"), n_docs.alias("n_docs"),
                     F.coalesce(F.col(f"t_{stage}"), zero).cast("bigint").alias("n_tokens"),
                     F.col(f"d_{stage}").cast("bigint").alias("n_distinct"),
                     F.coalesce(F.col(f"p_{stage}"), zero).cast("bigint").alias("n_pairs"))
            for stage in ("raw", "filtered")]
    return sizes.select(F.inline(F.array(*rows)))
