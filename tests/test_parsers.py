"""Line parsers on small hand-made landing rows, odd ones included."""

import datetime

from quarrykit.sources.accounts import account_rows, judge_account_lines
from quarrykit.sources.catalog import catalog_records, greedy_records, judge_catalog_lines
from quarrykit.plans import tracks
from quarrykit.sources.landing import first_copies, landed_once
from quarrykit.sources.tracks import judge_track_lines, track_points

T0 = datetime.datetime(2026, 1, 2, 3, 4, 5)
T1 = datetime.datetime(2026, 2, 2, 3, 4, 5)

GOOD = "2007,1,2,3,4,5,6,7,8,9,10,11,12"


def lines(spark, rows, catalog=False):
    if catalog:
        schema = "line_id bigint, source string, file_name string, line_no int, line string, landed_at timestamp"
        data = [(i, "shop", f, n, line, t) for i, f, n, line, t in rows]
    else:
        schema = "line_id bigint, file_name string, line_no int, line string, landed_at timestamp"
        data = rows
    return spark.createDataFrame(data, schema)


def outcomes(judged):
    return {r["line_no"]: r["outcome"] for r in judged.collect()}


def test_first_copy_is_earliest_then_smallest_id(spark):
    df = lines(spark, [(5, "f", 1, "a", T1), (9, "f", 1, "a", T0), (3, "f", 1, "a", T0),
                       (3, "f", 1, "a", T0), (7, "g", 1, "b", T1)])
    for choose in (first_copies, landed_once):
        rows = choose(df).collect()
        assert len(rows) == 2 and choose(df).columns == df.columns
        assert {(r["file_name"], r["line_no"]): r["line_id"] for r in rows} == {("f", 1): 3, ("g", 1): 7}


def test_a_log_of_single_lines_is_not_sorted(spark, sf0001):
    plan = tracks.points(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "LeftAnti" in plan


def test_first_copies_counts_copies(spark):
    df = lines(spark, [(5, "f", 1, "a", T1), (9, "f", 1, "a", T0), (7, "g", 1, "b", T1)])
    got = {r["file_name"]: r["n_copies"] for r in first_copies(df, with_copies=True).collect()}
    assert got == {"f": 2, "g": 1}


def test_track_reasons_in_order(spark):
    rows = [
        (1, "f", 1, None, T0),
        (2, "f", 2, "   ", T0),
        (3, "f", 3, " Year ,t01", T0),
        (4, "f", 4, "2007;1;2;3;4;5;6;7;8;9;10;11;12", T0),
        (5, "f", 5, "2007,1,2,3,4,5,6,7,8,9,10,11", T0),
        (6, "f", 6, "2007,1,2,3,NA,5,6,7,8,9,10,11,12", T0),
        (7, "f", 7, "2007,1,2,3,nan,5,6,7,8,9,10,11,12", T0),
        (8, "f", 8, "2007,1,2,3,1e999,5,6,7,8,9,10,11,12", T0),
        (9, "f", 9, "2007,1,2,3,1.5d,5,6,7,8,9,10,11,12", T0),
        (10, "f", 10, " 2007.0 , -1.5e2 ,+3,3,4,5,6,7,8,9,10,11,12 ", T0),
        (11, "f", 11, GOOD, T0),
        (12, "f", 12, "2007,1,2,3,,5,6,7,8,9,10,11,12", T0),
    ]
    judged = judge_track_lines(lines(spark, rows))
    assert outcomes(judged) == {
        1: "empty", 2: "empty", 3: "header", 4: "field_count", 5: "field_count",
        6: "not_numeric", 7: "not_numeric", 8: "not_numeric", 9: "not_numeric",
        10: "accepted", 11: "accepted", 12: "not_numeric"}
    points = {r["line_no"]: r for r in track_points(judged).collect()}
    assert points[10]["label"] == 2007.0
    assert points[10]["features"][:2] == [-150.0, 3.0]
    assert len(points[11]["features"]) == 12


def test_catalog_csv_rules(spark):
    rows = [
        (1, "f", 1, '"id","title","description","manufacturer","price"', T0),
        (2, "f", 2, '"a1","Red Pen","the red ink","Acme","1.5"', T0),
        (3, "f", 3, '"a2","Pad","","","2"', T0),
        (4, "f", 4, '"a3","Desk","oak, wide","Acme","90"', T0),
        (5, "f", 5, '"a4","","no title","Acme","3"', T0),
        (6, "f", 6, "a5,short", T0),
        (7, "f", 7, '" a6 ","Screen 19"" wide","x","","9"', T0),
        (8, "f", 8, "a7,TV,19\" display, silver,Brand,10", T0),
        (9, "f", 9, '"","t","d","m","1"', T0),
        (10, "f", 10, "", T0),
    ]
    judged = judge_catalog_lines(lines(spark, rows, catalog=True))
    assert outcomes(judged) == {1: "header", 2: "accepted", 3: "accepted", 4: "accepted",
                                5: "no_title", 6: "field_count", 7: "accepted",
                                8: "field_count", 9: "no_id", 10: "empty"}
    got = {r["line_no"]: (r["doc_id"], r["text"]) for r in catalog_records(judged).collect()}
    assert got[2] == ("a1", "Red Pen the red ink Acme")
    assert got[3] == ("a2", "Pad  ")
    assert got[4] == ("a3", "Desk oak, wide Acme")
    assert got[7] == (" a6 ", 'Screen 19" wide x ')


def test_catalog_greedy_mode(spark):
    rows = [
        (1, "f", 1, '"id","title","description","manufacturer","price"', T0),
        (2, "f", 2, '"a1","Red Pen","the red ink","Acme","1.5"', T0),
        (3, "f", 3, '"a2","Pad","","","2"', T0),
        (4, "f", 4, '"a3","Desk","oak, wide","Acme","90"', T0),
        (5, "f", 5, '"a4","","no title","Acme","3"', T0),
        (6, "f", 6, "a5,short", T0),
        (7, "f", 7, None, T0),
    ]
    got = {r["doc_id"]: r["text"] for r in greedy_records(lines(spark, rows, catalog=True)).collect()}
    assert got == {"a1": "Red Pen the red ink Acme", "a2": "Pad  ", "a3,Desk": "oak  wide Acme"}


def test_account_rules(spark):
    good = ["1000000001", "5000", "1", "2", "1", "30"] + ["2", "-1", "0", "-2", "1", "0"] \
        + ["100", "-400", "0", "-300", "50", "-50"] + ["10", "20", "30", "0", "0", "0"] + ["1"]
    f = "exports/accounts/2026-03-05/accounts_1.csv"
    rows = [
        (1, f, 1, ",X1,X2", T0),
        (2, f, 2, "ID,CREDIT_LIMIT", T0),
        (3, f, 3, None, T0),
        (4, f, 4, ",".join(good), T0),
        (5, f, 5, ",".join(good[:20]), T0),
        (6, f, 6, ",".join(["abc"] + good[1:]), T0),
        (7, f, 7, ",".join(good[:10] + ["n/a"] + good[11:]), T0),
        (8, f, 8, ",".join([" 1000000002"] + good[1:12] + ["100.00"] + good[13:]), T0),
        (9, f, 9, "  ", T0),
        (10, f, 10, ",".join([""] + good[1:]), T0),
    ]
    judged = judge_account_lines(lines(spark, rows))
    assert outcomes(judged) == {1: "skipped", 2: "skipped", 3: "skipped", 4: "accepted",
                                5: "field_count", 6: "bad_id", 7: "not_numeric", 8: "accepted",
                                9: "skipped", 10: "skipped"}
    typed = {r["line_no"]: r for r in account_rows(judged).collect()}
    assert typed[4]["export_date"] == datetime.date(2026, 3, 5)
    assert typed[8]["account_id"] == 1000000002
    assert typed[4]["label"] == 1.0


def test_line_ending_in_a_carriage_return_is_not_numeric(spark):
    line = "2001,1,2,3,4,5,6,7,8,9,10,11,12"
    rows = [(1, "f", 1, line + "\r", T0), (2, "f", 2, line, T0)]
    assert outcomes(judge_track_lines(lines(spark, rows))) == {1: "not_numeric", 2: "accepted"}
