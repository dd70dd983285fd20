"""Jobs on tables small enough to work out their results by hand; all rows are made up."""

import datetime

import pytest

from quarrykit.plans import catalog, landing, tracks
from quarrykit.sources.landing import CATALOG_LINE_SCHEMA, LINE_SCHEMA

T = datetime.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("small"))
    point = "{},{}" + ",0" * 11
    track = [(1, "t", 1, point.format(2000, 1), T), (2, "t", 2, point.format(2002, 3), T), (3, "t", 3, "x", T),
             (4, "t", 1, point.format(2000, 1), T + datetime.timedelta(1))]
    products = [(1, "shop", "s", 1, "a,red red the pot,,,1", T), (2, "shop", "s", 2, "b,pot,,,1", T),
                (3, "market", "m", 1, "c,the,,,1", T), (4, "market", "m", 2, "", T)]
    spark.createDataFrame(track, LINE_SCHEMA).write.parquet(f"{root}/track_lines.parquet")
    spark.createDataFrame(products, CATALOG_LINE_SCHEMA).write.parquet(f"{root}/catalog_lines.parquet")
    spark.createDataFrame([], LINE_SCHEMA).write.parquet(f"{root}/account_lines.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{root}/stop_words.parquet")
    return root


def test_terms_of_three_products(spark, folder):
    # Three documents: red in one of them, pot in two.
    top = {tuple(r) for r in catalog.tfidf_top_terms(spark, folder).collect()}
    assert top == {("a", 1, "red", 6.0), ("a", 2, "pot", 1.5), ("b", 1, "pot", 1.5)}
    maps = {r["doc_id"]: (r["n_terms"], r["weights"]) for r in catalog.tfidf_map(spark, folder).collect()}
    assert maps == {"a": (2, {"red": 6.0, "pot": 1.5}), "b": (1, {"pot": 1.5}), "c": (0, {})}
    sizes = {tuple(r) for r in catalog.vocabulary_stats(spark, folder).collect()}
    assert sizes == {("raw", 3, 6, 3, 5), ("filtered", 3, 4, 2, 3)}


def test_two_points_and_a_bad_line(spark, folder):
    first = tracks.feature_stats(spark, folder).where("feature = 1").first()
    assert tuple(first) == (1, 2, 1.0, 3.0, 2.0, pytest.approx(2**0.5))
    assert [r["line"][:4] for r in tracks.top_lines(spark, folder).collect()] == ["x", "2002", "2000"]
    report = {tuple(r) for r in landing.ingest_reject_report(spark, folder).collect()}
    assert report == {("track_lines", "accepted", 2), ("track_lines", "duplicate", 1), ("track_lines", "field_count", 1),
                      ("catalog_lines", "accepted", 3), ("catalog_lines", "empty", 1)}
