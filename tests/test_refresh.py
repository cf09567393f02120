"""Refreshing the warehouse, lookups that must be unique, and what changed between loads.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.jobs import reports, warehouse
from starmart.jobs.common import JobContext
from starmart.operators.differences import count_differences
from starmart.operators.lookups import scalar_lookup
from starmart.plans import refresh
from starmart.plans import warehouse as plans
from starmart.schemas import FACT_SALES, STAGING_SOURCES
from starmart.sources.tables import stage

NEXT = {"staging_orders": ("next_salesorder", "orderid"), "staging_customers": ("next_customer", "customerid"),
        "staging_products": ("next_product", "productid"), "staging_employees": ("next_employee", "employeeid")}


def merged_sources(spark, folder):
    """All sources with every next extract merged in, by a plain union that takes the newest row of a key."""
    staging = plans.load_staging(spark, folder)
    for name, (source, key) in NEXT.items():
        extract = stage(spark.read.parquet(f"{folder}/{source}.parquet"), STAGING_SOURCES[name][1])
        staging[name] = extract.unionByName(staging[name].join(extract, key, "left_anti"))
    return staging


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("fixture", ["sf001", "odd"])
def test_refresh_equals_a_full_build_and_keeps_keys(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    warehouse.warehouse_build(spark, folder)
    before = {r.salesid: r for r in JobContext(spark, folder).store.read("factsales").collect()}
    first = warehouse.warehouse_refresh(spark, folder)
    after = {r.salesid: r for r in first.collect()}
    columns = FACT_SALES.names[1:]
    merged = merged_sources(spark, folder)
    assert rows_of(first.select(*columns)) == rows_of(plans.sales_rows(merged).select(*columns))
    assert len(after) == first.count() >= len(before)
    lasting = ["dateid", "customerid", "productid", "quantitysold", "unitprice", "discount", "totalamount", "taxamount"]
    assert all([after[k][c] for c in lasting] == [row[c] for c in lasting] for k, row in before.items())

    version = JobContext(spark, folder).store.current("factsales").version
    assert rows_of(warehouse.warehouse_refresh(spark, folder)) == rows_of(first)
    assert JobContext(spark, folder).store.current("factsales").version == version
    for name, built in plans.build_dimensions(merged).as_tables().items():
        assert rows_of(JobContext(spark, folder).store.read(name)) == rows_of(built), name


def test_late_and_changed_keys_by_hand(spark):
    """Orders 1 and 2 are known; 3 comes late, 4 waits for its customer, and 5 loses its own."""
    def orders(*rows):
        return spark.createDataFrame([(o, c, e, 1, datetime(2024, 1, o)) for o, c, e in rows],
                                     "orderid long, customerid long, employeeid long, shipperid long, orderdate timestamp_ntz")

    def keys(name, *values):
        return spark.createDataFrame([(v,) for v in values], f"{name} long")

    def products(*rows):
        return spark.createDataFrame(rows, "productid long, categoryid long, supplierid long")

    lines = [(1, 1), (1, 1), (2, 1), (2, 9), (3, 1), (4, 1), (5, 1), (3, 9), (6, 1)]
    old = {"staging_orders": orders((1, 1, 7), (2, 1, None), (4, 8, None), (5, 1, None)),
           "staging_customers": keys("customerid", 1), "staging_employees": keys("employeeid", 6),
           "staging_products": products((1, 1, 1)), "staging_categories": keys("categoryid", 1, 2),
           "staging_shippers": keys("shipperid", 1), "staging_suppliers": keys("supplierid", 1),
           "staging_order_details": spark.createDataFrame(
               [(o, p, Decimal("2.00"), 3, Decimal("0.10")) for o, p in lines],
               "orderid long, productid long, unitprice decimal(10,2), qty short, discount decimal(10,2)")}
    changed = {"staging_orders": orders((3, 1, 6), (5, 99, None)), "staging_customers": keys("customerid", 8),
               "staging_employees": keys("employeeid", 7), "staging_products": products((1, 2, 1), (9, 5, 1))}
    merged = {**old, **{name: refresh.replace_rows(old[name], rows, NEXT[name][1]) for name, rows in changed.items()}}
    before = plans.keyed_sales(old)
    after = refresh.refresh_sales(before, old, merged, changed)
    assert rows_of(after.select("orderid", *FACT_SALES.names[1:])) == \
        rows_of(plans.keyed_sales(merged).select("orderid", *FACT_SALES.names[1:]))
    found = {r.salesid: (r.orderid, r.productid, r.employeeid, r.categoryid) for r in after.collect()}
    # The first three sales stay, with the employee and the category known now; that of order 5 goes.
    assert {r.salesid: r.orderid for r in before.collect()} == {1: 1, 2: 1, 3: 2, 4: 5}
    assert found == {1: (1, 1, 7, 2), 2: (1, 1, 7, 2), 3: (2, 1, None, 2), 5: (2, 9, None, None), 6: (3, 1, 6, 2),
                     7: (3, 9, 6, None), 8: (4, 1, None, 2)}


def test_refresh_after_another_job_replaced_a_table(spark, sf001):
    expected = rows_of(warehouse.warehouse_refresh(spark, sf001).drop("salesid"))
    warehouse.staging_load(spark, sf001)
    assert rows_of(warehouse.warehouse_refresh(spark, sf001).drop("salesid")) == expected


def test_lookup_takes_one_match_only(spark):
    rows = spark.createDataFrame([(1, datetime(2024, 1, 1)), (2, datetime(2024, 1, 1, 5)), (3, None), (4, datetime(2024, 1, 1))],
                                 "id int, at timestamp_ntz")
    days = spark.createDataFrame([(date(2024, 1, 1), 7), (date(2024, 1, 2), 8), (date(2024, 1, 2), 8), (None, 9)],
                                 "day date, key int")
    found = scalar_lookup(rows, days, {"at": "day"}, "key")
    assert found.columns == ["id", "at", "key"]
    assert sorted((r.id, r.key) for r in found.collect()) == [(1, 7), (2, None), (3, None), (4, 7)]
    asked = rows.withColumn("at", F.col("at") + F.expr("interval 1 day"))
    with pytest.raises(Exception, match="several rows of the lookup match at = 2024-01-02"):
        scalar_lookup(asked, days, {"at": "day"}, "key").count()


def test_differences_by_hand(spark):
    schema = "id int, name string, city string, dropped int"
    before = spark.createDataFrame([(1, "Ann", "Rome", 1), (2, "Bob", None, 1), (3, "Cid", "Oslo", 1), (4, "Dan", None, 1),
                                    (5, "Eve", "Kiel", 1), (None, "x", "y", 1)], schema)
    after = spark.createDataFrame([(1, "ann", "Rome", 1), (2, "Bob", "Bari", 1), (3, "Cid", "Oslo", 2), (4, "Dan", None, 1),
                                   (6, "Flo", None, 1), (7, None, None, 1), (None, "x", "y ", 1)], schema)
    # Changed: another case, a value for a NULL, and a trailing blank.  Only the ignored column differs in row 3.
    assert tuple(count_differences(before, after, "id", ("dropped",)).first()) == (2, 3, 2, 1)
    assert tuple(count_differences(None, after, "id").first()) == (7, 0, 0, 0)


def test_audit_of_two_loads_adds_up(spark, sf001):
    found = {(r.load_no, r.table_name): r for r in warehouse.dimension_change_audit(spark, sf001).collect()}
    assert len(found) == 14
    for table, source, key in (("dimcustomer", "customer", "customerid"), ("dimproduct", "product", "productid")):
        old, new = ({r[key]: r for r in spark.read.parquet(f"{sf001}/{load}_{source}.parquet")
                     .select(JobContext(spark, sf001).dims.as_tables()[table].columns).collect()} for load in ("src", "next"))
        both = old.keys() & new.keys()
        changed = sum(old[k] != new[k] for k in both)
        assert tuple(found[1, table])[2:] == (len(old), 0, 0, 0)
        assert tuple(found[2, table])[2:] == (len(new.keys() - old), changed, len(both) - changed, len(old.keys() - new))


def test_mart_reports_are_published_together(spark, sf001, scratch, monkeypatch):
    root, day = f"{scratch}/mart_reports", date(2024, 5, 6)
    first = reports.mart_reports_build(spark, sf001, day, root).collect()
    totals = {r.report_name: r for r in first}
    sales = reports.monthly_category_sales(spark, sf001)
    assert totals["monthly_category_sales"].row_count == sales.count() and len(first) == 12
    assert totals["monthly_category_sales"].control_total == sales.agg(F.sum("totalsales")).first()[0]
    assert reports.mart_reports_build(spark, sf001, day, root).collect() == first

    real = reports._mart_reports
    monkeypatch.setattr(reports, "_mart_reports", lambda ctx: real(ctx) | {
        "inventory_valuation": (ctx.dims.product.select(F.raise_error(F.lit("broken report")).alias("inventoryvalue")),
                                "inventoryvalue")})
    version = JobContext(spark, sf001, root).store.current("report_supplier_spending").version
    with pytest.raises(Exception, match="broken report"):
        reports.mart_reports_build(spark, sf001, day, root)
    store = JobContext(spark, sf001, root).store
    assert store.current("report_supplier_spending").version == version
    assert store.read("report_inventory_valuation").count() == totals["inventory_valuation"].row_count
