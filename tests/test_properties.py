"""Property tests: keys do not depend on splitting; a batch of changes equals its steps."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from starmart.operators import history as H
from starmart.operators.keys import assign_keys
from starmart.schemas import DIM_EMPLOYEE
from tests.test_history import CHANGE

# Each example runs Spark jobs, so examples are few and failures are reported unshrunk.
SLOW = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck),
                phases=[Phase.explicit, Phase.reuse, Phase.generate])

rows_strategy = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.one_of(st.none(), st.integers(0, 2))),
                         min_size=1, max_size=40)


@SLOW
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_keys_match_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "a long, b long, c long").repartition(parts)
    keyed = assign_keys(df, "k", ["a", "b", "c"], num_partitions=parts).collect()
    got = sorted((r["k"], r["a"], r["b"], r["c"]) for r in keyed)
    nulls_last = sorted(rows, key=lambda r: tuple((v is None, v or 0) for v in r))
    assert got == [(i + 1, *r) for i, r in enumerate(nulls_last)]


change_strategy = st.lists(
    st.tuples(st.sampled_from(["rep", "lead", None]), st.sampled_from(["A", "B", None]),
              st.sampled_from(["X", "Y"]), st.integers(0, 30)),
    min_size=1, max_size=6)


@SLOW
@given(feed=change_strategy)
def test_batch_equals_one_change_at_a_time(spark, feed):
    # Invented employee and changes for the test.
    dim = spark.createDataFrame([(1, "Doe", "Jo", "rep", date(1980, 1, 1), date(2020, 1, 1), "A", "X",
                                  None, None, "C", None, None)], DIM_EMPLOYEE.struct())
    start = H.initialize(dim)
    base = datetime(2024, 1, 1)
    changes = [(i + 1, 1, t, a, c, base + timedelta(days=d)) for i, (t, a, c, d) in enumerate(feed)]
    batch = H.apply_changes(start, spark.createDataFrame(changes, CHANGE))
    ordered = sorted(changes, key=lambda r: (r[5], r[0]))
    step = start
    for change in ordered:
        step = H.apply_changes(step, spark.createDataFrame([change], CHANGE))

    def shape(df):
        rows = [(r["title"], r["address"], r["city"], r["startdate"], r["enddate"], r["iscurrent"])
                for r in df.collect()]
        return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))

    assert shape(batch) == shape(step)
    rows = batch.collect()
    assert sum(1 for r in rows if r["iscurrent"]) == 1
    spans = sorted((r["startdate"], r["enddate"]) for r in rows)
    assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
