"""Streaming jobs give the batch result whatever the batch cuts and restarts."""

import datetime
import os
import tempfile

import pytest
from quarrykit.functions.text import ASCII_WORD
from quarrykit.sources.landing import CATALOG_LINE_SCHEMA, LINE_SCHEMA, first_copies
from quarrykit.sources.tracks import judge_track_lines, track_points
from quarrykit.streaming import jobs

GOOD = "{y},1,2,3,4,5,6,7,8,9,10,11,12"


def deliveries():
    """Landing files in arrival order; the third re-delivers the first file."""
    t = [datetime.datetime(2026, 1, d, 6, 0, 0) for d in (1, 2, 9, 10)]
    f1 = "exports/tracks/2026-01-01/tracks_1.csv"
    f2 = "exports/tracks/2026-01-02/tracks_2.csv"
    first = [(10, f1, 1, "year,t01", t[0]), (11, f1, 2, GOOD.format(y=2007), t[0]),
             (11, f1, 2, GOOD.format(y=2007), t[0]), (12, f1, 3, "2001,1,2", t[0])]
    second = [(20, f2, 1, GOOD.format(y=1999), t[1]), (21, f2, 2, None, t[1])]
    again = [(30, f1, 1, "year,t01", t[2]), (31, f1, 2, GOOD.format(y=2007), t[2]),
             (32, f1, 3, "2001,1,2", t[2])]
    fourth = [(40, f2, 3, GOOD.format(y=2007.0), t[3])]
    return [first, second, again, fourth]


def land(spark, folder, index, rows, schema=LINE_SCHEMA):
    path = os.path.join(folder, f"part-{index:03d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    stamp = 1_700_000_000 + index * 1000
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def expected(spark):
    rows = [r for d in deliveries() for r in d]
    pts = track_points(judge_track_lines(first_copies(spark.createDataFrame(rows, LINE_SCHEMA))))
    return sorted((r["line_id"], r["label"]) for r in pts.collect())


def points_of(job):
    return sorted((r["line_id"], r["label"]) for r in job.points().collect())


@pytest.mark.parametrize("files_per_trigger", [1, 2, 10])
def test_track_stream_equals_batch(spark, files_per_trigger):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    for i, rows in enumerate(deliveries()):
        land(spark, landing, i, rows)
    job = jobs.TrackIngest(spark, os.path.join(root, "out"))
    job.start(landing, max_files_per_trigger=files_per_trigger).awaitTermination()
    assert points_of(job) == expected(spark)
    assert points_of(job) == [(11, 2007.0), (20, 1999.0), (40, 2007.0)]


def test_restart_and_replayed_batch_write_nothing_twice(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    out = os.path.join(root, "out")
    parts = deliveries()
    for i, rows in enumerate(parts[:2]):
        land(spark, landing, i, rows)
    job = jobs.TrackIngest(spark, out)
    job.start(landing, max_files_per_trigger=1).awaitTermination()

    # a batch that fails after writing its rows but before its commit
    class Crashing(jobs.TrackIngest):
        def process(self, batch, batch_id, attempt):
            super().process(batch, batch_id, attempt)
            raise RuntimeError("stop before commit")

    for i, rows in enumerate(parts[2:], start=2):
        land(spark, landing, i, rows)
    crashing = Crashing(spark, out)
    with pytest.raises(Exception):
        crashing.start(landing, max_files_per_trigger=1).awaitTermination()
    restarted = jobs.TrackIngest(spark, out)
    restarted.start(landing, max_files_per_trigger=1).awaitTermination()
    assert points_of(restarted) == expected(spark)
    # a batch whose commit is already recorded is skipped when replayed
    batch = spark.createDataFrame(parts[3], LINE_SCHEMA)
    restarted(batch, 0)
    assert points_of(restarted) == expected(spark)


def test_year_counts_stream(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    for i, rows in enumerate(deliveries()):
        land(spark, landing, i, rows)
    job = jobs.YearCounts(spark, os.path.join(root, "out"))
    job.start(landing, max_files_per_trigger=1).awaitTermination()
    assert sorted(tuple(r) for r in job.counts().collect()) == [(1999.0, 1), (2007.0, 2)]


def test_running_stream_picks_up_new_files(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    parts = deliveries()
    for i, rows in enumerate(parts[:2]):
        land(spark, landing, i, rows)
    job = jobs.TrackIngest(spark, os.path.join(root, "out"))
    query = job.start(landing, max_files_per_trigger=1, available_now=False,
                      processing_time="1 second")
    try:
        query.processAllAvailable()
        for i, rows in enumerate(parts[2:], start=2):
            land(spark, landing, i, rows)
        query.processAllAvailable()
    finally:
        query.stop()
    assert points_of(job) == expected(spark)


def test_late_file_is_read_on_the_next_run(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    parts = deliveries()
    land(spark, landing, 2000, parts[0])
    job = jobs.YearCounts(spark, os.path.join(root, "out"))
    job.start(landing).awaitTermination()
    # Dated 1000 s times 1400, or 16 days, before the file already read.
    land(spark, landing, 600, parts[1])
    job.start(landing).awaitTermination()
    assert sorted(tuple(r) for r in job.counts().collect()) == [(1999.0, 1), (2007.0, 1)]


def test_snapshot_reads_only_the_newest_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    for i, rows in enumerate(deliveries()):
        land(spark, landing, i, rows)
    job = jobs.YearCounts(spark, os.path.join(root, "out"))
    job.start(landing, max_files_per_trigger=1).awaitTermination()
    plan = job.counts()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan and "Join" not in plan


def account(account_id, label):
    return ",".join([str(account_id), "5", "1", "1", "1", "30", *["-1"] * 6, *["-10"] * 6, *["20"] * 6, str(label)])


def account_deliveries():
    """Made-up exports of two months; the older file of the first account lands last."""
    t = [datetime.datetime(2026, 3, d) for d in (1, 2, 3)]
    new, old = (f"exports/accounts/2026-0{m}-01/a.csv" for m in (3, 2))
    return [[(1, new, 1, account(7, 1), t[0]), (2, new, 2, "ID,X", t[0])],
            [(3, new, 1, account(7, 1), t[1]), (4, new, 3, account(8, 0), t[1])],
            [(5, old, 1, account(7, 0), t[2]), (6, old, 2, account(9, 0), t[2])]]


def catalog_deliveries():
    """Made-up products; the second delivery repeats a line and adds to a product."""
    t = [datetime.datetime(2026, 3, d) for d in (1, 2, 3)]
    f = "exports/shop/2026-03-01/s.csv"
    return [[(1, "shop", f, 1, "a,red the pot,,,1", t[0]), (2, "shop", f, 2, "b,pot,,,1", t[0])],
            [(3, "shop", f, 2, "b,pot,,,1", t[1]), (4, "shop", f, 3, "a,red,,,1", t[1])],
            [(5, "shop", f, 4, "c,lid,,,1", t[2]), (6, "shop", f, 5, "bad", t[2])]]


def stop_list(spark):
    return spark.createDataFrame([("the",)], "word string")


RESTARTS = {
    "year counts": (
        jobs.YearCounts, deliveries, LINE_SCHEMA, lambda spark: (),
        lambda job: job.counts(), {(1999.0, 1), (2007.0, 2)}),
    "accounts": (
        jobs.AccountUpsert, account_deliveries, LINE_SCHEMA, lambda spark: (),
        lambda job: job.table().select("account_id", "line_id", "delay", "bill", "paid", "label"),
        {(7, 1, 1.0, 10.0, 20.0, 1.0), (8, 4, 1.0, 10.0, 20.0, 0.0), (9, 6, 1.0, 10.0, 20.0, 0.0)}),
    "catalog records": (
        jobs.CatalogIngest, catalog_deliveries, CATALOG_LINE_SCHEMA, lambda spark: (),
        lambda job: job.records().select("line_id", "doc_id"), {(1, "a"), (2, "b"), (4, "a"), (5, "c")}),
    "catalog weights": (
        jobs.CatalogWeights, catalog_deliveries, CATALOG_LINE_SCHEMA, lambda spark: (stop_list(spark),),
        lambda job: job.tfidf().select("doc_id", "token", "tf", "df", "tfidf"),
        {("a", "red", 2, 1, 6.0), ("a", "pot", 1, 2, 1.5), ("b", "pot", 1, 2, 1.5), ("c", "lid", 1, 1, 3.0)}),
}


@pytest.mark.parametrize("name", RESTARTS)
def test_restart_after_a_crash_counts_every_line_once(spark, name):
    kind, parts, schema, options, result, want = RESTARTS[name]
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")

    class Crashing(kind):
        def process(self, batch, batch_id, attempt):
            super().process(batch, batch_id, attempt)
            if batch_id == 1:
                raise RuntimeError("stop before commit")

    for i, rows in enumerate(parts()):
        land(spark, landing, i, rows, schema)
    with pytest.raises(Exception, match="stop before commit"):
        Crashing(spark, out, *options(spark)).start(landing, max_files_per_trigger=1).awaitTermination()
    job = kind(spark, out, *options(spark))
    job.start(landing, max_files_per_trigger=1).awaitTermination()
    assert {tuple(r) for r in result(job).collect()} == want


def test_line_counts_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    folders = {t: os.path.join(root, t) for t in jobs.LineCounts.TABLES}
    parts = dict(zip(folders, (deliveries(), catalog_deliveries(), account_deliveries()), strict=True))
    for half in (slice(0, 1), slice(1, None)):
        for table, folder in folders.items():
            schema = CATALOG_LINE_SCHEMA if table == "catalog_lines" else LINE_SCHEMA
            for i, rows in list(enumerate(parts[table]))[half]:
                land(spark, folder, i, rows, schema)
        job = jobs.LineCounts(spark, os.path.join(root, "out"))
        job.start_all(folders, max_files_per_trigger=1).awaitTermination()
    got = {(r["file_name"].split("/")[1], r["n_lines"], r["n_accepted"], r["n_rejected"], r["deliveries"])
           for r in job.counts().collect()}
    assert got == {("tracks", 3, 1, 2, 2), ("tracks", 3, 2, 1, 2), ("shop", 5, 4, 1, 3),
                   ("accounts", 3, 2, 0, 2), ("accounts", 2, 2, 0, 1)}


def test_batches_are_cut_into_tokens_once(spark, tmp_path, monkeypatch):
    """Counts and frequencies of a batch come from the terms that it wrote; its days need no search for copies."""
    job = jobs.CatalogWeights(spark, str(tmp_path), spark.createDataFrame([("the",)], "word string"))
    append, same_days, cut, days = job.store.append, jobs.same_days, [], []

    def plan_of(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    def appended(name, df, *rest):
        cut.extend([name] if ASCII_WORD in plan_of(df) else [])
        append(name, df, *rest)

    def looked_up(history, lines):
        days.append(plan_of(lines))
        return same_days(history, lines)

    monkeypatch.setattr(job.store, "append", appended)
    monkeypatch.setattr(jobs, "same_days", looked_up)
    for batch, line in enumerate(['"p1","the red pen","red ink","",""', '"p1","red pen","","",""']):
        job(spark.createDataFrame([(batch, "shop", f"a/2026-01-01/{batch}.csv", 1, line, None)], CATALOG_LINE_SCHEMA), batch)
    assert cut == ["terms", "terms"]
    assert len(days) == 2 and not any("Aggregate" in plan for plan in days)
    assert {(r["token"], r["tf"], r["df"]) for r in job.tfidf().collect()} == {("red", 3, 1), ("pen", 2, 1), ("ink", 1, 1)}
