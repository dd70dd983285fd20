"""Drift of exports and payment alerts against plain restatements; all rows are made up."""

import datetime
import os
import random
import tempfile

import numpy as np
import pytest

from quarrykit.operators import drift
from quarrykit.operators.accounts import FEATURE_COLUMNS, payment_features
from quarrykit.plans import accounts
from quarrykit.sources.landing import LINE_SCHEMA
from quarrykit.streaming.alerts import DelayAlerts

DAY = datetime.timedelta(days=1)


def exact_drift(rows):
    """{(export, feature): (rows, earlier rows, drift)} from all values."""
    out = {}
    dates = sorted({r["export_date"] for r in rows if r["export_date"]})
    for date in dates[1:]:
        for f in FEATURE_COLUMNS:
            now = np.sort([r[f] for r in rows if r["export_date"] == date])
            past = np.sort([r[f] for r in rows if r["export_date"] and r["export_date"] < date])
            at = np.concatenate([now, past])
            shares = [np.searchsorted(x, at, "right") / len(x) for x in (now, past)]
            out[date, f] = len(now), len(past), np.abs(shares[0] - shares[1]).max()
    return out


def check_drift(got, rows, within):
    want = exact_drift(rows)
    got = {(r["export_date"], r["feature"]): (r["n_rows"], r["n_earlier"], r["drift"]) for r in got.collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert max((abs(got[k][2] - want[k][2]) for k in want), default=0) <= within


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_drift_of_exports(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = payment_features(accounts.account_ingest(spark, data)).collect()
    check_drift(accounts.export_drift(spark, data), rows, 0.02)


def test_drift_of_large_shifted_and_late_exports(spark):
    rng = np.random.default_rng(3)
    schema = "export_date date, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    parts = []
    for month, n in ((1, 9000), (2, 7000), (3, 1), (2, 3000)):
        values = np.round(rng.normal(month, 1, (n, len(FEATURE_COLUMNS))), 1)
        parts.append([(datetime.date(2026, month, 1), *map(float, v)) for v in values])
    parts[0].append((None, *[1.0] * len(FEATURE_COLUMNS)))
    tables = [spark.createDataFrame(p, schema) for p in parts]
    stored = drift.summaries(tables[0])
    for table in tables[1:]:
        stored = stored.unionByName(drift.summaries(table))
    check_drift(drift.drift(stored), [dict(zip(["export_date", *FEATURE_COLUMNS], r, strict=True)) for p in parts for r in p], 0.02)
    assert drift.drift(drift.summaries(tables[0])).count() == 0
    assert drift.drift(drift.summaries(tables[0].limit(0))).count() == 0


def landed(line_id, account, export, at, delay):
    values = ["1"] * 25
    values[0], values[6] = str(account), str(delay)
    return line_id, f"exports/accounts/{export}/a.csv", line_id, ",".join(values), at


def plain_alerts(rows):
    """Row by row, remembering every alert for ever."""
    out = []
    for line_id, name, _, line, at in sorted(rows, key=lambda r: (r[4], r[0])):
        values, export = line.split(","), datetime.date.fromisoformat(name.split("/")[2])
        stale = at > datetime.datetime(export.year, export.month, export.day) + 60 * DAY
        muted = any(a == int(values[0]) and abs(e - export) <= 45 * DAY for a, e, *_ in out)
        if float(values[6]) >= 2 and not stale and not muted:
            out.append((int(values[0]), export, line_id, float(values[6])))
    return sorted(out)


@pytest.mark.parametrize("files_per_trigger", [1, 5, 100])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, files_per_trigger):
    rng = random.Random(7)
    files, n = [], 0
    for step in range(12):
        at = datetime.datetime(2026, 1, 5) + step * 23 * DAY
        rows = []
        for _ in range(20):
            export = at.date() - rng.choice([0, 3, 20, 45, 60, 61, 70]) * DAY
            n += 1
            rows.append(landed(n, rng.randrange(8), export, at, rng.choice([-1, 0, 1, 2, 3])))
        files.append(rows + rows[:3])
    root = tempfile.mkdtemp(prefix="alerts-")

    def land(some):
        for i in some:
            path = os.path.join(root, "landing", f"part-{i:03d}")
            spark.createDataFrame(files[i], LINE_SCHEMA).coalesce(1).write.parquet(path)
            for name in os.listdir(path):
                os.utime(os.path.join(path, name), (1_700_000_000 + i * 1000,) * 2)

    for some in (range(7), range(7, 12)):
        land(some)
        job = DelayAlerts(spark, os.path.join(root, "out"))
        job.start(os.path.join(root, "landing"), files_per_trigger).awaitTermination()
    got = sorted(tuple(r) for r in job.alerts().collect())
    assert got == plain_alerts([r for f in files for r in f])
    assert len(got) > 20
