"""Command line: ``python -m quarrykit <job> <inputs...> <output folder>``.

Jobs:
  year-baseline  TRACK_LINES OUT              mean-year baseline RMSE per split
  year-regression TRACK_LINES OUT             50-step gradient-descent regression
  catalog-tfidf  FEED_1 FEED_2 STOP_WORDS OUT TF-IDF over two merged catalog feeds
  classifiers    ACCOUNT_LINES OUT            four classifiers on account features
  account-features ACCOUNT_LINES OUT          current feature table, keyed by account_id
  ingest-tracks | ingest-accounts LINES OUT   typed rows plus quarantine
Inputs are landing logs (parquet); put --text first to read plain text files
with one record (or one stop word) per line instead.
Wrong arguments print this usage and exit with status 2.
"""

from __future__ import annotations

import sys

USAGE = __doc__


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    plain = bool(args) and args[0] == "--text"
    if plain:
        args = args[1:]
    arity = {"year-baseline": 2, "year-regression": 2, "catalog-tfidf": 4, "classifiers": 2,
             "ingest-tracks": 2, "ingest-accounts": 2, "account-features": 2}
    if not args or args[0] not in arity or len(args) - 1 != arity[args[0]]:
        print(USAGE, file=sys.stderr)
        return 2
    from quarrykit.plans import workflows
    from quarrykit.session import build_session

    spark = build_session(app_name=f"quarrykit-{args[0]}")
    job, rest = args[0], args[1:]
    if job == "year-baseline":
        result = workflows.year_baseline(spark, *rest, text=plain)
    elif job == "year-regression":
        result = workflows.year_regression(spark, *rest, text=plain)
    elif job == "catalog-tfidf":
        result = workflows.catalog_tfidf(spark, rest[:2], rest[2], rest[3], plain=plain)
    elif job == "classifiers":
        if not spark.sparkContext.getCheckpointDir():
            from quarrykit.session import scratch_root
            scratch_root(spark)
        result = workflows.classifier_comparison(spark, *rest, text=plain)
    elif job == "account-features":
        result = workflows.account_features(spark, *rest, text=plain)
    elif job == "ingest-tracks":
        result = workflows.ingest_tracks(spark, *rest, text=plain)
    else:
        result = workflows.ingest_accounts(spark, *rest, text=plain)
    result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
