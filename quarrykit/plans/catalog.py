"""Jobs over the two product catalog feeds: records, tokens and TF-IDF.

Documents are the distinct ``doc_id`` values over both feeds; a document holds
the tokens of all its records.  Functions take the session and the folder
holding ``catalog_lines.parquet`` and ``stop_words.parquet``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarrykit.functions.parsing import path_date
from quarrykit.operators import history, linkage, text
from quarrykit.sources.catalog import (GREEDY_PATTERN, catalog_quarantine, catalog_records,
                                       greedy_records, judge_catalog_lines, product_fields)
from quarrykit.sources.landing import LINE_KEY, first_of_each, read_lines, read_stop_words

SOURCES = ["shop", "market"]
LINK_FIELDS = ["code", "manufacturer", "price"]
RECORD_ORDER = ["source", "file_name", "line_no"]


def catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, f"{data_dir}/catalog_lines.parquet", catalog=True)


def single_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of every landed line, dealt by ``LINE_KEY`` to tasks of even size.

    This shuffles each line once, however many there are, and the tasks that parse them stay small.
    """
    lines = catalog_lines(spark, data_dir)
    return first_of_each(text.dealt(lines, lines.count(), *LINE_KEY))


def judged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_catalog_lines(single_lines(spark, data_dir))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list: distinct words exactly as delivered."""
    return read_stop_words(spark, f"{data_dir}/stop_words.parquet")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product records of both feeds, parsed as CSV."""
    return catalog_records(judged_lines(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_quarantine(judged_lines(spark, data_dir))


def records_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product records by the greedy parser: quotes stripped, then a greedy five-group pattern."""
    return greedy_records(single_lines(spark, data_dir))


def tokenized(spark: SparkSession, data_dir: str, unicode: bool = False) -> DataFrame:
    return text.with_tokens(records(spark, data_dir), unicode=unicode)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenized(spark, data_dir).select("line_id", "source", "doc_id", "tokens")


def tokenize_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenized(spark, data_dir, unicode=True).select("line_id", "source", "doc_id", "tokens")


def placed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenized records, dealt by their document to tasks of even size."""
    total = catalog_lines(spark, data_dir).count()
    return text.with_tokens(text.dealt(records(spark, data_dir), total, "doc_id"))


def filtered(spark: SparkSession, data_dir: str, count_removed: bool = False) -> DataFrame:
    """Records with tokens after stop-word removal; they stay in the tasks that parsed them."""
    return text.remove_stop_words(tokenized(spark, data_dir), stop_words(spark, data_dir),
                                  LINE_KEY, count_removed=count_removed)


def token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence after stop words: source, doc_id, token."""
    tokens = tokenized(spark, data_dir).select("source", "doc_id", F.explode("tokens").alias("token"))
    return text.without_stop_words(tokens, stop_words(spark, data_dir))


def stopword_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered(spark, data_dir, count_removed=True).select(
        "line_id", "doc_id", "tokens", "n_removed")


def corpus_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop and market records in one corpus, every record kept.

    Both feeds land in one log, so they are parsed and freed of stop words together.
    """
    return filtered(spark, data_dir).where(F.col("source").isin(SOURCES)).select("source", "line_id", "doc_id", "tokens")


def corpus_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One token list per product, records ordered by source, file and line."""
    return text.merge_corpus(filtered(spark, data_dir), RECORD_ORDER)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.term_frequency(placed(spark, data_dir), stop_words(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.document_frequency(term_frequency(spark, data_dir))


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """N (all documents), documents with tokens, and the records behind them."""
    return text.document_sizes(tokenized(spark, data_dir), stop_words(spark, data_dir)).agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if("has_tokens").alias("n_with_tokens"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("n_records"))


def _weights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(tf, idf) tables of the merged catalog corpus, sharing one term count."""
    tf = term_frequency(spark, data_dir)
    return tf, text.idf(text.document_frequency(tf), text.document_count(records(spark, data_dir)))


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weights(spark, data_dir)[1]


def idf_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.idf_histogram(idf(spark, data_dir))


def catalog_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every token in every product over both feeds."""
    tf, weights = _weights(spark, data_dir)
    return text.tfidf(tf, weights)


def tfidf_map(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = records(spark, data_dir).select("doc_id").distinct()
    return text.tfidf_maps(catalog_tfidf(spark, data_dir), documents)


def tfidf_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_terms(catalog_tfidf(spark, data_dir), 5)


def catalog_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that both feeds list under one id, with the likeness of their two texts."""
    return text.feed_likeness(placed(spark, data_dir), stop_words(spark, data_dir), *SOURCES)


def catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop product whose text is most like that of each market product, where one is alike at all."""
    found = text.closest_documents(tokenized(spark, data_dir), stop_words(spark, data_dir), "market", "shop")
    return found.select(F.col("one").alias("market_id"), F.col("other").alias("shop_id"), "similarity")


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's successive texts, by the export dates of its records."""
    return history.text_versions(records(spark, data_dir).withColumn("export_date", path_date(F.col("file_name"))))


def catalog_link_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly agreement in code, manufacturer or price suggests that two listings are one product."""
    products = product_fields(judged_lines(spark, data_dir)).persist()
    try:
        counts = linkage.agreement_counts(products, LINK_FIELDS, *SOURCES)
        shops = products.where(F.col("source") == SOURCES[0]).count()
    finally:
        products.unpersist()
    rows = []
    if sum(counts.values()):
        rows = [(field, m, u, math.log2(m / u) if m and u else None)
                for field, (m, u) in zip(LINK_FIELDS, linkage.match_weights(counts, 1 / shops), strict=True)]
    return spark.createDataFrame(rows, "field string, m double, u double, weight double")


def catalog_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words of the catalog that occur together far more often than chance."""
    return text.phrases(tokenized(spark, data_dir, unicode=True), stop_words(spark, data_dir))


def top_tokens(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent tokens after stop words, with document frequency."""
    per_token = term_frequency(spark, data_dir).groupBy("token").agg(
        F.sum("tf").alias("n_occurrences"), F.count(F.lit(1)).alias("df"))
    top = per_token.orderBy(F.col("n_occurrences").desc(), F.col("token").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_occurrences").desc(), F.col("token").asc()))
    return top.select(rank.cast("int").alias("rank"), "token", "n_occurrences", "df")


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus size before ('raw') and after ('filtered') stop-word removal.

    Both stages come from one term count over the raw tokens, with stop words
    marked rather than removed.
    """
    return text.corpus_sizes_by_stage(placed(spark, data_dir), stop_words(spark, data_dir))


def catalog_parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: landed lines, CSV records, greedy records and distinct ids."""
    judged = judged_lines(spark, data_dir)
    stripped = F.replace(F.col("line"), F.lit('"'), F.lit(""))
    greedy_ok = (stripped.isNotNull() & stripped.rlike(GREEDY_PATTERN)
                 & (F.regexp_extract(stripped, GREEDY_PATTERN, 1) != F.lit("id")))
    accepted = F.col("outcome") == "accepted"
    return judged.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(accepted).alias("n_records"),
        F.count_if(greedy_ok).alias("n_records_greedy"),
        F.count_distinct(F.when(accepted, F.col("doc_id"))).alias("n_doc_ids"))


# ------------------------------------------------------- shared documents

DOCUMENT_STOP_WORDS = ["the", "a", "is", "to", "of", "and", "in", "that", "it", "for"]


def documents_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-count TF-IDF over the shared documents corpus, ten-word stop list."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    # These texts are long, so a task takes fewer.
    spread = text.dealt(docs, docs.count(), "doc_id", size=2000)
    words = spark.createDataFrame([(w,) for w in DOCUMENT_STOP_WORDS], "word string")
    tf = text.term_frequency(text.with_tokens(spread), words)
    weights = text.idf(text.document_frequency(tf), text.document_count(docs))
    return text.tfidf(tf, weights)
