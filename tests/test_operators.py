"""Hand-worked cases for keys, quality checks, row changes, reports and hierarchies."""

from __future__ import annotations

import itertools
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.operators.changes import delete_where, update_where
from starmart.operators.keys import assign_keys
from starmart.plans import reports


def test_keys_are_dense_ordered_and_split_independent(spark):
    rows = [(i % 7, (i * 3) % 5, i % 2) for i in range(200)] + [(1, 1, 1)] * 50
    df = spark.createDataFrame(rows, "a long, b long, c long")
    one = assign_keys(df.repartition(1), "k", ["a", "b", "c"]).collect()
    many = assign_keys(df.repartition(13), "k", ["a", "b", "c"], num_partitions=5).collect()
    for keyed in (one, many):
        keys = sorted(r["k"] for r in keyed)
        assert keys == list(range(1, len(rows) + 1))
        ordered = [(r["a"], r["b"], r["c"]) for r in sorted(keyed, key=lambda r: r["k"])]
        assert ordered == sorted(ordered)
    assert sorted((r["k"], r["a"], r["b"], r["c"]) for r in one) == \
        sorted((r["k"], r["a"], r["b"], r["c"]) for r in many)


def test_keys_continue_from_start(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "a long")
    assert sorted((r["a"], r["k"]) for r in assign_keys(df, "k", ["a"], start=11).collect()) == \
        [(1, 11), (2, 12), (3, 13)]


def test_broken_references_not_in_semantics(spark):
    fact = spark.createDataFrame([(1, 1), (None, 1), (9, 1), (9, 9)], "a long, b long")
    dim_a = spark.createDataFrame([(1,)], "a long")
    dim_b = spark.createDataFrame([(1,)], "b long")
    got = quality.broken_references(fact, [("a", dim_a), ("b", dim_b)]).first()[0]
    assert got == 2
    empty = spark.createDataFrame([], "a long")
    fact2 = spark.createDataFrame([(1,), (None,)], "a long")
    assert quality.broken_references(fact2, [("a", empty)]).first()[0] == 2


def test_width_and_null_checks(spark):
    # Invented customer phones for the test.
    df = spark.createDataFrame([("1" * 21,), ("1" * 20,), (None,)], "phone string")
    got = quality.width_violations(df, "dimcustomer", [("phone", "phone", 20)]).first()
    assert got["violations"] == 1
    assert quality.null_counts(df, "t", ["phone"]).first()["null_count"] == 1


def test_update_and_delete_three_valued(spark):
    df = spark.createDataFrame([(1, 19), (2, 21), (3, None)], "id int, age int")
    kept = sorted(r["id"] for r in delete_where(df, F.col("age") > 20).collect())
    assert kept == [1, 3]
    upd = update_where(df, F.col("age") > 20, {"age": F.col("age") + 1, "id": F.col("age")})
    assert sorted([tuple(r) for r in upd.collect()], key=str) == \
        sorted([(1, 19), (21, 22), (3, None)], key=str)


def test_floor_mean_is_exact(spark):
    fact = spark.createDataFrame(
        [(1, 1, 1, Decimal("0.99"))] + [(1, 1, 1, Decimal("1.00"))] * 29999,
        "productid long, customerid long, dateid long, totalamount decimal(10,2)")
    dp = spark.createDataFrame([(1, 5)], "productid long, categoryid long")
    dc = spark.createDataFrame([(1, "X")], "customerid long, country string")
    dd = spark.createDataFrame([(1, date(2023, 1, 1))], "dateid long, date date")
    row = reports.average_sale_by_category_country(fact, dp, dc, dd).first()
    assert row["monthlysales"] == 0


def test_inventory_nulls_first(spark):
    p = spark.createDataFrame([("a", 1, Decimal("5.00")), ("b", None, Decimal("1.00")),
                               ("c", 1, Decimal("7.00"))],
                              "productname string, unitsinstock int, unitprice decimal(10,2)")
    got = [r["inventoryvalue"] for r in reports.inventory_valuation(p).collect()]
    assert got == [None, Decimal("7.00"), Decimal("5.00")]


def test_growth_zero_divisor_fails(spark):
    fact = spark.createDataFrame([(1, Decimal("0.00")), (2, Decimal("5.00"))],
                                 "dateid long, totalamount decimal(10,2)")
    dd = spark.createDataFrame([(1, 2023, 1), (2, 2023, 2)], "dateid long, year int, month int")
    with pytest.raises(ArithmeticException):
        reports.monthly_sales_growth(fact, dd).collect()


def test_growth_uses_previous_month_with_sales(spark):
    fact = spark.createDataFrame([(1, Decimal("19.85")), (3, Decimal("39.70"))],
                                 "dateid long, totalamount decimal(10,2)")
    dd = spark.createDataFrame([(1, 2023, 1), (3, 2023, 3)], "dateid long, year int, month int")
    got = sorted((r["month"], r["previousmonthsales"], r["growthrate"])
                 for r in reports.monthly_sales_growth(fact, dd).collect())
    assert got == [(1, None, None), (3, Decimal("19.85"), 1.0)]


def _brute_chains(links):
    out = {}
    for e in links:
        seen, cur, steps = set(), e, 0
        while links[cur] is not None and links[cur] in links:
            if cur in seen:
                steps = None
                break
            seen.add(cur)
            cur, steps = links[cur], steps + 1
        out[e] = (steps, cur if steps is not None else None)
    return out


def test_report_options(spark):
    lines = spark.createDataFrame(
        [(1, 1, Decimal("10.00"), 1), (2, 2, Decimal("5.00"), 1), (3, 3, Decimal("7.00"), 1),
         (4, 4, Decimal("1.00"), 1)], "productid long, orderid long, unitprice decimal(10,2), qty short")
    products = spark.createDataFrame([(1, "p1", 1), (2, "p2", 1), (3, "p3", 2), (4, "p4", 2)],
                                     "productid long, productname string, supplierid long")
    suppliers = spark.createDataFrame([(1, "A"), (2, "B")], "supplierid long, companyname string")
    per = sorted(tuple(r) for r in reports.supplier_top_products(lines, products, suppliers, n=1,
                                                                  per_supplier=True).collect())
    assert per == [("A", "p1", Decimal("10.00")), ("B", "p3", Decimal("7.00"))]
    overall = [tuple(r) for r in reports.supplier_top_products(lines, products, suppliers, n=1).collect()]
    assert overall == [("A", "p1", Decimal("10.00"))]
