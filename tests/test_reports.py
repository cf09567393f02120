"""Reports on small tables made up for the tests, with rows worked out by hand, in the order they promise."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from starmart.operators import history
from starmart.plans import marts, reports
from starmart.sources.store import TableStore

FACT = ("dateid int, customerid long, productid long, employeeid long, categoryid long, "
        "quantitysold int, unitprice decimal(10,2), totalamount decimal(10,2), taxamount decimal(10,2)")


@pytest.fixture(scope="module")
def star(spark):
    sales = [(1, 1, 1, 1, 1, 2, D("5.00"), D("10.00"), D("1.00")), (1, 1, 1, 1, 1, 1, D("5.00"), D("5.00"), D("0.50")),
             (2, 2, 2, 1, 2, 4, D("2.50"), D("9.90"), D("0.99")), (3, 2, 3, 2, 1, 9, D("1.00"), D("9.00"), D("0.90"))]
    days = [(1, date(2024, 1, 3), 3, 1, 1, 2024), (2, date(2024, 1, 9), 9, 1, 1, 2024), (3, date(2024, 5, 7), 7, 5, 2, 2024)]
    return {
        "fact": spark.createDataFrame(sales, FACT),
        "date": spark.createDataFrame(days, "dateid int, date date, day int, month int, quarter int, year int"),
        "product": spark.createDataFrame([(1, "Tea", 1, 7), (2, "Nut", 2, 8), (3, "Tea", 1, 8)],
                                         "productid long, productname string, categoryid long, supplierid long"),
        "category": spark.createDataFrame([(1, "Drinks"), (2, "")], "categoryid long, categoryname string"),
        "customer": spark.createDataFrame([(1, "Ann", "A", None, "FR"), (2, "Bob", "B", None, "DE")],
                                          "customerid long, contactname string, companyname string, region string, country string"),
        "employee": spark.createDataFrame([(1, "E", "One"), (2, "E", "Two")], "employeeid long, firstname string, lastname string"),
        "supplier": spark.createDataFrame([(7, "Seven"), (8, "Eight")], "supplierid long, companyname string"),
    }


def rows(report):
    return [tuple(r) for r in report.collect()]


def test_product_and_category_reports(star):
    fact, product, category, day = star["fact"], star["product"], star["category"], star["date"]
    assert rows(reports.top_products_by_transactions(fact, product, category)) == [
        ("Tea", "Drinks", 3, D("24.00"), D("2.40")), ("Nut", "", 1, D("10.00"), D("0.99"))]
    assert rows(reports.category_quantity_ranking(fact, product, category)) == [(1, "Drinks", 12), (2, "", 4)]
    assert rows(reports.weekly_category_sales(fact, day, product, category)) == [
        (1, "Drinks", 1, 1, 3, D("15.00"), D("24.90")), (2, "", 2, 1, 4, D("9.90"), D("24.90")),
        (1, "Drinks", 19, 5, 9, D("9.00"), D("9.00"))]
    assert rows(reports.quarterly_top_products(fact, day, product)) == [(1, 2024, "Nut", 4), (1, 2024, "Tea", 3), (2, 2024, "Tea", 9)]
    assert rows(reports.monthly_category_sales(fact, day, category)) == [
        (1, 2024, "Drinks", D("15.00")), (1, 2024, "", D("9.90")), (5, 2024, "Drinks", D("9.00"))]


def test_customer_employee_and_date_reports(star):
    fact = star["fact"]
    assert rows(reports.customer_activity_ranking(fact, star["customer"], star["product"], star["category"])) == [
        (1, "Ann", None, "FR", 2, D("15.00"), "Drinks"), (2, "Bob", None, "DE", 2, D("18.90"), ", Drinks")]
    assert rows(reports.customer_sales_overview(fact, star["customer"])) == [("B", D("18.90"), 2), ("A", D("15.00"), 2)]
    assert rows(reports.employee_sales_performance(fact, star["employee"])) == [("E", "One", 3, D("24.90")), ("E", "Two", 1, D("9.00"))]
    assert rows(reports.first_week_sales(fact, star["date"])) == [(1, D("15.00"), 3), (5, D("9.00"), 9)]
    assert rows(reports.average_sale_by_category_country(fact, star["product"], star["customer"], star["date"])) == [
        (1, 1, "FR", 7), (1, 2, "DE", 9), (5, 1, "DE", 9)]


def test_an_empty_category_name_is_kept(star):
    only = star["fact"].where("productid = 2")
    assert reports.customer_activity_ranking(only, star["customer"], star["product"], star["category"]).first()[-1] == ""


def test_growth_keeps_small_rates(spark, star):
    sales = spark.createDataFrame([(1, D("3000000.00")), (3, D("3000100.00"))], "dateid int, totalamount decimal(10,2)")
    growth = {r.month: r.growthrate for r in reports.monthly_sales_growth(sales, star["date"]).collect()}
    assert growth == {1: None, 5: pytest.approx(100 / 3_000_000, rel=1e-12)}


def test_supplier_costs_take_large_lines_and_exact_means(spark, star):
    lines = spark.createDataFrame([(1, D("60000.00"), 2000), (2, D("0.01"), 1), (2, D("0.01"), 1), (2, D("0.02"), 1)],
                                  "productid long, unitprice decimal(10,2), qty short")
    found = {r.productname: r for r in reports.supplier_product_costs(lines, star["product"], star["supplier"]).collect()}
    assert found["Tea"].totalspend == D("120000000.00")
    assert found["Nut"].averageunitprice == pytest.approx(0.04 / 3, rel=1e-12)
    assert rows(reports.supplier_top_products(lines, star["product"], star["supplier"])) == [
        ("Eight", "Nut", D("0.04")), ("Seven", "Tea", D("120000000.00"))]
    assert marts.supplier_purchases_rows(lines, star["product"]).count() == 2


def test_spending_covers_all_snapshots(spark, star):
    written = spark.createDataFrame([(7, D("5.00"), date(2024, 1, 31)), (7, D("6.00"), date(2024, 2, 29))],
                                    "supplierid long, totalpurchaseamount decimal(18,2), purchasedate date")
    assert rows(reports.supplier_spending(written, star["supplier"])) == [
        ("Seven", D("6.00"), 2024, 2), ("Seven", D("5.00"), 2024, 1)]


def test_a_failed_manifest_read_is_no_empty_store(spark, scratch, monkeypatch):
    root = f"{scratch}/failing-store"
    TableStore(spark, root).write("kept", spark.range(3))
    store = TableStore(spark, root)

    def fail():
        raise OSError("storage timed out")

    monkeypatch.setattr(store, "_current", fail)
    with pytest.raises(OSError):
        store.create_table("kept", spark.range(0).schema)
    assert TableStore(spark, root).read("kept").count() == 3
    assert not TableStore(spark, f"{scratch}/no-store").exists("kept")


def test_sales_at_tied_changes_go_to_the_version_that_lasts(spark):
    at = datetime(2024, 3, 1)
    versions = [(1, datetime(2024, 1, 1), at, "a", "x"), (1, at, at, "b", "x"), (1, at, datetime(9999, 1, 1), "c", "x")]
    for order in (versions, versions[::-1]):
        table = spark.createDataFrame(order, "employeeid long, startdate timestamp, enddate timestamp, title string, address string")
        sales = spark.createDataFrame([(1, at, 5), (1, datetime(2024, 2, 1), 7)], "employeeid long, sold timestamp, amount int")
        assert {(r.title, r.amount) for r in history.version_at(table, sales, "sold").collect()} == {("c", 5), ("a", 7)}
