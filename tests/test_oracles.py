"""Every job with a SQL statement of its result matches DuckDB on that SQL."""

import pytest

from quarrykit.plans import accounts, catalog, landing, sql, tracks
from tests.compare import assert_same_rows, duck_rows

JOBS = {
    "account_as_of": accounts.account_as_of,
    "delay_transitions": accounts.delay_transitions,
    "catalog_history": catalog.catalog_history,
    "catalog_phrases": catalog.catalog_phrases,
    "track_ingest": tracks.points,
    "label_min": tracks.label_min,
    "label_shift": tracks.label_shift,
    "l2_normalize": tracks.l2_normalize_points,
    "feature_slice": tracks.feature_slice,
    "points_split": tracks.points_split,
    "split_counts": tracks.split_counts,
    "mean_baseline": tracks.mean_baseline,
    "year_baseline_report": tracks.year_baseline_report,
    "baseline_residuals": tracks.baseline_residuals,
    "feature_minmax": tracks.feature_minmax,
    "feature_cells": tracks.feature_cells,
    "linear_predict": tracks.linear_predict,
    "gradient_sum": tracks.gradient_sum,
    "top_lines": tracks.top_lines,
    "points_preview": tracks.points_preview,
    "year_distribution": tracks.year_distribution,
    "feature_stats": tracks.feature_stats,
    "catalog_ingest": catalog.records,
    "term_frequency": catalog.term_frequency,
    "document_frequency": catalog.document_frequency,
    "idf": catalog.idf,
    "catalog_tfidf": catalog.catalog_tfidf,
    "catalog_id_overlap": catalog.catalog_id_overlap,
    "document_count": catalog.document_count,
    "top_tokens": catalog.top_tokens,
    "tfidf_top_terms": catalog.tfidf_top_terms,
    "catalog_parse_counts": catalog.catalog_parse_counts,
    "vocabulary_stats": catalog.vocabulary_stats,
    "idf_histogram": catalog.idf_histogram,
    "payment_features": accounts.payment_features,
    "account_feature_table": accounts.account_feature_table,
    "account_split": accounts.account_split,
    "label_index": accounts.label_index,
    "majority_class_error": accounts.majority_class_error,
    "account_label_profile": accounts.account_label_profile,
    "ingest_reject_report": landing.ingest_reject_report,
    "documents_tfidf": catalog.documents_tfidf,
    "track_quarantine": tracks.quarantine,
    "catalog_quarantine": catalog.quarantine,
    "account_quarantine": accounts.quarantine,
    "stopword_ingest": catalog.stop_words,
    "catalog_ingest_greedy": catalog.records_greedy,
    "tokenize": catalog.tokenize,
    "tokenize_unicode": catalog.tokenize_unicode,
    "stopword_remove": catalog.stopword_remove,
    "corpus_union": catalog.corpus_union,
    "corpus_merge": catalog.corpus_merge,
    "account_ingest": accounts.account_ingest,
    "account_feature_merge": accounts.account_feature_merge,
    "feature_assemble": accounts.feature_assemble,
    "naive_bayes_params": accounts.naive_bayes_params,
    "naive_bayes": accounts.naive_bayes,
    "feature_index": accounts.feature_index,
    "tfidf_map": catalog.tfidf_map,
    "linear_fit": tracks.linear_fit,
    "training_curve": tracks.training_curve,
    "year_regression_report": tracks.year_regression_report,
    "regression_residuals": tracks.regression_residuals,
    "regression_by_width": tracks.regression_by_width,
}

# Rows equal up to ties: equal lines or equal weights may be ranked either way.
TIE_ORDERED = {"top_lines"}


def test_every_oracle_has_a_job():
    assert set(sql.oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in JOBS[name](spark, data_dir).collect()]
    want = duck_rows(data_dir, sql.oracle_queries()[name])
    if name in TIE_ORDERED:
        got = [r[1:] for r in got]
        want = [r[1:] for r in want]
    assert_same_rows(got, want, rel=1e-9)
