"""Jobs without exact reference SQL, checked against brute force on the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from starmart.jobs import analytics, history, reports, statements
from tests.helpers import duck


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def _rank_ok(values: list, v, q: float) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    above = sum(1 for x in values if x > v)
    return v in values and below <= q * n + 0.01 * n and above <= (1 - q) * n + 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf01, con):
    got = {(r["year"], r["month"]): (r["order_count"], r["estimated_customers"])
           for r in analytics.approx_distinct_customers_by_month(spark, sf01).collect()}
    exact = con.execute("""
        SELECT year(orderdate), month(orderdate), COUNT(*), COUNT(DISTINCT customerid)
        FROM src_salesorder WHERE orderdate IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for y, m, n, d in exact:
        orders, est = got[(y, m)]
        assert orders == n
        assert abs(est - d) <= 0.05 * d and (d == 0 or est >= 1)


def test_median_is_a_rank_median(spark, sf01, con):
    rows = reports.median_sale_by_category_country(spark, sf01).collect()
    fact = con.execute("""
        SELECT month(d.date), p.categoryid, c.country, f.totalamount
        FROM (""" + _fact_sql() + """) f
        JOIN src_product p ON f.productid = p.productid
        JOIN src_customer c ON f.customerid = c.customerid
        JOIN (SELECT DISTINCT CAST(orderdate AS DATE) AS date FROM src_salesorder) d
          ON f.orderdate = d.date""").fetchdf()
    fact.columns = ["month", "cat", "country", "amount"]
    groups = {k: list(g["amount"]) for k, g in fact.groupby(["month", "cat", "country"], dropna=False)}
    assert len(rows) == len(groups)
    for r in rows:
        key = (r["month"], r["productcategory"], r["country"])
        values = next(v for k, v in groups.items()
                      if all((a == b) or (pd.isna(a) and b is None) for a, b in zip(k, key)))
        assert r["n"] == len(values)
        assert _rank_ok(values, float(r["median_amount"]), 0.5)


def _fact_sql() -> str:
    return """
        SELECT od.productid, o.customerid, o.orderdate,
               CAST(od.qty * od.unitprice - od.discount AS DECIMAL(10, 2)) AS totalamount
        FROM src_orderdetail od JOIN src_salesorder o ON od.orderid = o.orderid
        JOIN src_customer c ON o.customerid = c.customerid
        JOIN src_product p ON od.productid = p.productid"""


def test_latency_percentiles_are_rank_quantiles(spark, sf01, con):
    log = con.execute("SELECT queryid, exec_time_ms FROM statement_log").fetchdf()
    groups = {k: list(g["exec_time_ms"]) for k, g in log.groupby("queryid")}
    for r in statements.statement_latency_percentiles(spark, sf01).collect():
        values = groups[r["queryid"]]
        assert r["calls"] == len(values)
        assert r["p50_ms"] <= r["p95_ms"] <= r["p99_ms"]
        for q, v in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])):
            assert _rank_ok(values, v, q)


def test_trend_fit_matches_least_squares(spark, sf01):
    monthly = [tuple(r) for r in reports.monthly_category_sales(spark, sf01).collect()]
    frame = pd.DataFrame(monthly, columns=["month", "year", "categoryname", "totalsales"])
    got = {r["categoryname"]: r for r in reports.category_sales_trend_fit(spark, sf01).collect()}
    for name, g in frame.groupby("categoryname"):
        x = (12 * (g["year"] - 2021) + g["month"] - 1).to_numpy(dtype=float)
        y = g["totalsales"].astype(float).to_numpy()
        r = got[name]
        assert r["months"] == len(g)
        if len(g) == 1:
            assert r["slope"] is None and r["intercept"] is None
        else:
            slope, intercept = np.polyfit(x, y, 1)
            assert np.isclose(r["slope"], slope, rtol=1e-6, atol=1e-6)
            assert np.isclose(r["intercept"], intercept, rtol=1e-6, atol=1e-4)


def test_sales_by_employee_version_brute_force(spark, sf001):
    hist = history.employee_history_build(spark, sf001).collect()
    con = duck(sf001)
    sales = con.execute("""
        SELECT o.employeeid, o.orderdate,
               CAST(od.qty * od.unitprice - od.discount AS DECIMAL(10, 2)) AS amount
        FROM src_orderdetail od JOIN src_salesorder o ON od.orderid = o.orderid
        JOIN src_customer c ON o.customerid = c.customerid
        JOIN src_product p ON od.productid = p.productid
        JOIN src_employee e ON o.employeeid = e.employeeid
        WHERE o.orderdate = date_trunc('day', o.orderdate)""").fetchall()
    expected: dict = {}
    for emp, at, amount in sales:
        match = [v for v in hist if v["employeeid"] == emp and v["startdate"] is not None
                 and v["startdate"] <= at < v["enddate"]]
        assert len(match) <= 1
        if match:
            key = (emp, match[0]["startdate"], match[0]["enddate"])
            n, total = expected.get(key, (0, 0))
            expected[key] = (n + 1, total + amount)
    got = {(r["employeeid"], r["startdate"], r["enddate"]): (r["numberofsales"], r["totalsales"])
           for r in history.sales_by_employee_version(spark, sf001).collect()}
    assert got == expected


def test_customer_segments_measures(spark, sf01, con):
    rows = analytics.customer_segments(spark, sf01).collect()
    customers = con.execute("SELECT COUNT(*) FROM src_customer").fetchone()[0]
    ordering = con.execute("""
        SELECT customerid, COUNT(*) FROM src_salesorder
        WHERE customerid IS NOT NULL GROUP BY customerid""").fetchall()
    by_id = {r["customerid"]: r for r in rows}
    assert len(rows) >= customers and len(by_id) == len(rows)
    for cid, n in ordering:
        assert by_id[cid]["orders"] == n
        assert 1 <= by_id[cid]["r_score"] <= 5 and 1 <= by_id[cid]["f_score"] <= 5
        assert by_id[cid]["segment"] != "no orders"
