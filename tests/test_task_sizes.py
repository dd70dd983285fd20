"""Tasks and files stay small however large the tables are."""

import pytest
from pyspark.sql import functions as F

from quarrykit.operators import text
from quarrykit.plans import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_dealt_to_more_tasks_as_they_grow(spark):
    records = spark.range(2000).selectExpr("cast(id % 500 as string) AS doc_id", "'a b' AS text")
    assert text.dealt(records, 2000, "doc_id", size=20).rdd.getNumPartitions() == 100
    assert text.dealt(records, 4000, "doc_id", size=20).rdd.getNumPartitions() == 200


@pytest.mark.parametrize("query", [
    "term_frequency", "catalog_tfidf", "tfidf_map", "top_tokens", "tfidf_top_terms",
    "document_frequency", "idf", "idf_histogram", "catalog_id_overlap", "vocabulary_stats"])
def test_catalog_tokens_are_counted_where_their_document_is(spark, sf0001, query):
    plan = plan_of(getattr(catalog, query)(spark, sf0001))
    assert "REPARTITION_BY_NUM" in plan
    assert "hashpartitioning(doc_id" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(doc_id" in line and "token" in line]


@pytest.mark.parametrize("query", ["corpus_union", "stopword_remove", "documents_tfidf"])
def test_texts_reach_tasks_of_bounded_size(spark, sf0001, query):
    assert "REPARTITION_BY_NUM" in plan_of(getattr(catalog, query)(spark, sf0001))


def test_pairs_of_frequent_tokens_are_not_shuffled_to_their_weights(spark, monkeypatch):
    """Also where the vocabulary is too large for a broadcast."""
    monkeypatch.setattr(text, "FREQUENT", 3)
    tf = spark.range(8).selectExpr("cast(id AS string) AS doc_id", "explode(array('all', 'only' || id)) AS token", "id + 1 AS tf")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        weights = text.tfidf(tf, text.idf(text.document_frequency(tf), F.lit(8)))
        assert "BroadcastHashJoin" in plan_of(weights)
        got = {(r["doc_id"], r["token"]): (r["df"], r["tfidf"]) for r in weights.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == {(str(i), t): (df, (i + 1) * 8 / df) for i in range(8) for t, df in (("all", 8), (f"only{i}", 1))}


@pytest.mark.parametrize("query", ["records", "records_greedy", "stopword_remove", "corpus_union"])
def test_a_landed_line_is_shuffled_once(spark, sf0001, query):
    """Also where the list of repeated lines would be too large for a broadcast."""
    plan = plan_of(getattr(catalog, query)(spark, sf0001))
    assert plan.count("Exchange hashpartitioning(file_name") == 1
    assert "LeftAnti" not in plan and "xxhash64" not in plan


def test_lines_are_parsed_in_more_tasks_as_they_grow(spark, tmp_path):
    """No task gets more lines from a larger table."""
    lines = spark.range(100_000).selectExpr(
        "id AS line_id", "'shop' AS source", "'f' AS file_name", "cast(id AS int) AS line_no", "'1,a,b,c,2' AS line",
        "timestamp'2026-01-01' AS landed_at")
    tasks = spark.sparkContext.defaultParallelism
    lines.unionAll(lines.selectExpr("line_id", "source", "'g' AS file_name", "line_no", "line", "landed_at")).write.parquet(
        f"{tmp_path}/catalog_lines.parquet")
    found = catalog.records(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == max(tasks, 20)
    assert found.count() == 200_000


@pytest.mark.parametrize("query", ["top_tokens", "idf", "idf_histogram", "catalog_tfidf", "tfidf_map"])
def test_copies_of_lines_are_found_in_tasks_of_even_size(spark, sf0001, query):
    """A join with a list of repeated lines would sort ever larger parts of the table."""
    plan = plan_of(getattr(catalog, query)(spark, sf0001))
    assert "xxhash64" not in plan
    assert [line for line in plan.splitlines() if "hashpartitioning(file_name" in line and "REPARTITION_BY_NUM" in line]
