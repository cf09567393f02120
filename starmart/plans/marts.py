"""Data-mart facts: the supplier-purchase snapshot and the product-sales fact."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import dates, money
from starmart.operators.keys import assign_keys
from starmart.schemas import FACT_PRODUCT_SALES, FACT_SUPPLIER_PURCHASES

SUPPLIER_TOTAL = FACT_SUPPLIER_PURCHASES.columns[2].dtype


def load_date(as_of: date | None) -> date:
    """The snapshot date: ``as_of`` when given, else today's date (UTC)."""
    return as_of or datetime.now(timezone.utc).date()


def supplier_purchases_rows(lines: DataFrame, products: DataFrame, as_of: date | None = None) -> DataFrame:
    """Per supplier: gross value and distinct products of all its products' order lines.

    Lines are summed per product first, so the hot products collapse in the
    map-side partial aggregate and the product join sees one row per product;
    a second, small aggregate then rolls products up to suppliers, where the
    distinct product count is a plain row count.  Stamped with the load date.
    """
    per_product = (lines.groupBy("productid")
                   .agg(F.sum(money.gross_amount(F.col("qty"), F.col("unitprice"))).alias("gross")))
    matched = per_product.join(products.select("productid", "supplierid"), "productid")
    per_supplier = matched.groupBy("supplierid").agg(
        F.sum("gross").cast(SUPPLIER_TOTAL).alias("totalpurchaseamount"),
        F.count(F.lit(1)).cast("int").alias("numberofproducts"))
    return per_supplier.select(
        "supplierid", "totalpurchaseamount",
        F.lit(load_date(as_of)).cast("date").alias("purchasedate"), "numberofproducts")


def unknown_suppliers(snapshot: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Snapshot rows whose supplier is NULL or absent from the supplier table."""
    known = suppliers.select("supplierid").where(F.col("supplierid").isNotNull()).distinct()
    return snapshot.join(known, "supplierid", "left_anti")


def supplier_purchases(snapshot: DataFrame, start: int = 1) -> DataFrame:
    keyed = assign_keys(snapshot, "purchaseid", ["supplierid"], start=start)
    return keyed.select(*[F.col(c.name).cast(c.dtype) for c in FACT_SUPPLIER_PURCHASES.columns])


def product_sales_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Product-sales rows with the order-line sort columns, before keys.

    One row per line with an existing order and product; customers are not
    checked.  ``dateid`` is the order date's key (midnight orders only);
    ``totalsales`` is qty x line price, with no discount.
    """
    o = orders.select("orderid", dates.midnight_date_key(F.col("orderdate")).alias("dateid"))
    p = products.select("productid")
    joined = lines.join(o, "orderid").join(p, "productid")
    return joined.select(
        "orderid", "productid", "qty", "discount", "unitprice", "dateid",
        F.col("qty").cast("int").alias("quantitysold"),
        money.gross_amount(F.col("qty"), F.col("unitprice")).alias("totalsales"))


def product_sales_rows(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The product-sales fact's columns without ``factsalesid``, as reports read them."""
    return product_sales_lines(lines, orders, products).select(
        "dateid", "productid", "quantitysold", "totalsales")


def product_sales(lines: DataFrame, orders: DataFrame, products: DataFrame, start: int = 1) -> DataFrame:
    keyed = assign_keys(product_sales_lines(lines, orders, products), "factsalesid",
                        ["orderid", "productid", "qty", "discount", "unitprice"], start=start)
    return keyed.select(*[F.col(c.name).cast(c.dtype) for c in FACT_PRODUCT_SALES.columns])
