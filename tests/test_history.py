"""Type 2 history: hand-worked cases and batch-equals-one-by-one."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import history as H
from starmart.schemas import DIM_EMPLOYEE

T0 = datetime(2024, 1, 1, 9, 0)
T1 = datetime(2024, 2, 1, 9, 0)
T2 = datetime(2024, 3, 1, 9, 0)
OPEN = datetime(9999, 12, 31)

CHANGE = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("employeeid", T.LongType()),
    T.StructField("title", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("changed_at", T.TimestampNTZType())])


def dim(spark, rows=None):
    # Invented employees for the test.
    rows = rows or [(1, "Doe", "Jo", "rep", date(1980, 1, 1), date(2020, 1, 1), "A", "X", None,
                     None, "C", None, None)]
    return spark.createDataFrame(rows, DIM_EMPLOYEE.struct())


def changes(spark, rows):
    return spark.createDataFrame(rows, CHANGE)


def versions(df):
    return sorted((r["title"], r["address"], r["city"], r["startdate"], r["enddate"], r["iscurrent"])
                  for r in df.collect())


@pytest.fixture(scope="module")
def initial(spark):
    return H.initialize(dim(spark))


def test_initialize(initial):
    rows = initial.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["startdate"] == datetime(2020, 1, 1) and r["enddate"] == OPEN and r["iscurrent"]
    assert r["employeehistoryid"] >= 1


@pytest.mark.parametrize("feed,expected", [
    ([(1, 1, "rep", "B", "X", T1)],
     [("rep", "A", "X", datetime(2020, 1, 1), T1, False), ("rep", "B", "X", T1, OPEN, True)]),
    ([(1, 1, "rep", "A", "X", T1)],
     [("rep", "A", "X", datetime(2020, 1, 1), OPEN, True)]),
    ([(1, 1, "rep", "A", "Y", T1)],
     [("rep", "A", "Y", datetime(2020, 1, 1), OPEN, True)]),
    ([(1, 1, "rep", None, "X", T1)],
     [("rep", None, "X", datetime(2020, 1, 1), OPEN, True)]),
    ([(1, 1, "lead", None, "X", T1)],
     [("lead", None, "X", T1, OPEN, True), ("rep", "A", "X", datetime(2020, 1, 1), T1, False)]),
    ([(1, 1, "lead", "A", "Y", T1)],
     [("lead", "A", "X", T1, OPEN, True), ("rep", "A", "X", datetime(2020, 1, 1), T1, False)]),
    ([(1, 1, "rep", "B", "X", T1), (2, 1, "rep", "A", "X", T2)],
     [("rep", "A", "X", datetime(2020, 1, 1), T1, False), ("rep", "A", "X", T2, OPEN, True),
      ("rep", "B", "X", T1, T2, False)]),
    ([(1, 99, "boss", "Z", "Q", T1)],
     [("rep", "A", "X", datetime(2020, 1, 1), OPEN, True)]),
])
def test_hand_worked_cases(spark, initial, feed, expected):
    out = H.apply_changes(initial, changes(spark, feed))
    assert versions(out) == sorted(expected)


def test_redelivered_and_late_changes(spark, initial):
    # A redelivered row counts once; a late row is ordered by changed_at.
    feed = [(2, 1, "rep", "A", "X", T2), (1, 1, "rep", "B", "X", T1), (1, 1, "rep", "B", "X", T1)]
    out = H.apply_changes(initial, changes(spark, feed))
    assert versions(out) == sorted([
        ("rep", "A", "X", datetime(2020, 1, 1), T1, False), ("rep", "B", "X", T1, T2, False),
        ("rep", "A", "X", T2, OPEN, True)])


def test_detect_changes(spark):
    current = dim(spark).select("employeeid", "title", "address", "city")
    feed = [(1, 1, "rep", "B", "X", T0), (2, 1, "rep", None, "Y", T1), (3, 1, "lead", None, "Y", T2)]
    got = {r["change_id"]: r["is_change"] for r in H.detect_changes(current, changes(spark, feed)).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_batch_equals_one_by_one(spark, initial):
    feed = [(1, 1, "rep", "B", "X", T0), (2, 1, "lead", "B", "Y", T1), (3, 1, "lead", None, "Z", T2),
            (4, 1, "boss", "C", "Z", datetime(2024, 4, 1))]
    batch = H.apply_changes(initial, changes(spark, feed))
    step = initial
    for row in feed:
        step = H.apply_changes(step, changes(spark, [row]))
    assert versions(batch) == versions(step)
    current = [r for r in batch.collect() if r["iscurrent"]]
    assert len(current) == 1
    spans = sorted((r["startdate"], r["enddate"]) for r in batch.collect())
    assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    ids = [r["employeehistoryid"] for r in batch.collect()]
    assert len(set(ids)) == len(ids)


def test_version_at(spark, initial):
    out = H.apply_changes(initial, changes(spark, [(1, 1, "lead", "A", "X", T1)]))
    facts = spark.createDataFrame(
        [(1, datetime(2019, 6, 1), 1), (1, datetime(2023, 6, 1), 2), (1, datetime(2024, 2, 2), 3),
         (1, T1, 4)], "employeeid long, orderdate timestamp_ntz, n int")
    got = sorted((r["n"], r["title"]) for r in H.version_at(out, facts, "orderdate").collect())
    assert got == [(2, "rep"), (3, "lead"), (4, "lead")]


def test_scans_across_small_blocks(spark):
    from starmart.operators import scans

    rows = [(g, g // 4, (g * 7) % 5) for g in range(23)]
    df = spark.createDataFrame(rows, "_g long, k long, v long")
    prev = {r["_g"]: (r["prev_k"], r["prev_v"]) for r in
            scans.previous_row(df, "_g", 3, ["k", "v"]).collect()}
    assert prev == {g: ((None, None) if g == 0 else (rows[g - 1][1], rows[g - 1][2])) for g in range(23)}
    best = {r["_g"]: r["m"] for r in scans.running_max(
        df, "_g", 3, {"m": F.when(F.col("v") >= 3, F.struct("_g", "v"))}).collect()}
    for g in range(23):
        seen = [(x, v) for x, _, v in rows[:g + 1] if v >= 3]
        assert (tuple(best[g]) if best[g] is not None else None) == (max(seen) if seen else None)


def test_history_with_tiny_blocks_matches_default(spark, initial, monkeypatch):
    from starmart.operators import scans

    feed = [(1, 1, "rep", "B", "X", T0), (2, 1, "lead", "B", "Y", T1), (3, 1, "lead", None, "Z", T2),
            (4, 1, "boss", "C", "Z", datetime(2024, 4, 1)), (5, 1, "boss", "C", "W", datetime(2024, 5, 1))]
    many = dim(spark, [(i, "Doe", "Jo", "rep", date(1980, 1, 1), date(2020, 1, 1), "A", "X", None,
                        None, "C", None, None) for i in range(1, 6)])
    start = H.initialize(many)
    wide = [(i * 10 + c, i, t, a, ci, at) for i in range(1, 6) for c, _, t, a, ci, at in feed]
    expected = versions(H.apply_changes(start, changes(spark, wide)))
    monkeypatch.setattr(scans, "MIN_BLOCK", 2)
    assert versions(H.apply_changes(start, changes(spark, wide))) == expected
    facts = spark.createDataFrame([(i, T1, 1) for i in range(1, 6)], "employeeid long, orderdate timestamp_ntz, n int")
    hist = H.apply_changes(start, changes(spark, wide))
    got = sorted((r["employeeid"], r["title"]) for r in H.version_at(hist, facts, "orderdate").collect())
    assert got == [(i, "lead") for i in range(1, 6)]


def test_sale_after_a_change_that_predates_the_hire_date(spark):
    # Made-up employee, hired in June 2020, whose first change is dated before that.
    versions = spark.createDataFrame(
        [(1, datetime(2020, 6, 1), datetime(2019, 1, 1), "old", "a"), (1, datetime(2019, 1, 1), datetime(9999, 12, 31), "new", "a")],
        "employeeid long, startdate timestamp_ntz, enddate timestamp_ntz, title string, address string")
    sale = spark.createDataFrame([(1, datetime(2021, 1, 1), 5)], "employeeid long, at timestamp_ntz, n int")
    assert [(r.title, r.n) for r in H.version_at(versions, sale, "at").collect()] == [("new", 5)]
