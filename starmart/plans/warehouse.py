"""Staging, dimensions and the sales fact of the star schema.

Every function here is a lazy DataFrame plan; nothing runs until a job writes
or collects.  The sales fact is built in two halves before the one large join:

* orders are matched to their customer (inner) and looked up against
  employees and shippers (left), and get their date key;
* products are looked up against categories and suppliers (left);
* order lines then join both halves (inner).

Doing the lookups per order and per product, not per line, keeps the dimension
joins off the largest table.  Dimension joins are left to the planner: a side
whose measured size is under the broadcast threshold is broadcast, a larger one
is shuffled, and adaptive execution splits skewed key partitions (customer 1
is a wholesale buyer, product 7 the best seller).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import dates, money
from starmart.operators.keys import assign_keys
from starmart.schemas import (
    DIM_CATEGORY, DIM_CUSTOMER, DIM_DATE, DIM_EMPLOYEE, DIM_PRODUCT, DIM_SHIPPER,
    DIM_SUPPLIER, FACT_SALES, STAGING_SOURCES, TableSpec,
)
from starmart.sources.tables import read_source, stage

# Sort order that numbers order lines: the surrogate key order of the facts.
LINE_ORDER = ["orderid", "productid", "qty", "discount", "unitprice"]


def load_staging(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eight staging tables, each a positional, typed copy of its source."""
    return {name: stage(read_source(spark, source_dir, src), spec)
            for name, (src, spec) in STAGING_SOURCES.items()}


def _project(df: DataFrame, spec: TableSpec, renames: dict[str, str] | None = None) -> DataFrame:
    renames = renames or {}
    return df.select(*[F.col(renames.get(c.name, c.name)).cast(c.dtype).alias(c.name)
                       for c in spec.columns])


def dim_customer(staging_customers: DataFrame) -> DataFrame:
    """Customers without the fax column; values copied unchanged."""
    return _project(staging_customers, DIM_CUSTOMER)


def dim_product(staging_products: DataFrame) -> DataFrame:
    """Seven product columns; stock widened to int; discontinued products stay."""
    return _project(staging_products, DIM_PRODUCT)


def dim_category(staging_categories: DataFrame) -> DataFrame:
    """Categories without the picture; names kept exactly, so near-duplicates stay apart."""
    return _project(staging_categories, DIM_CATEGORY)


def dim_employee(staging_employees: DataFrame) -> DataFrame:
    """Thirteen employee columns; phone becomes homephone, timestamps become dates."""
    e = staging_employees.withColumn("birthdate", F.to_date("birthdate")) \
                         .withColumn("hiredate", F.to_date("hiredate"))
    return _project(e, DIM_EMPLOYEE, {"homephone": "phone"})


def dim_shipper(staging_shippers: DataFrame) -> DataFrame:
    return _project(staging_shippers, DIM_SHIPPER)


def dim_supplier(staging_suppliers: DataFrame) -> DataFrame:
    """Suppliers without fax and homepage."""
    return _project(staging_suppliers, DIM_SUPPLIER)


def dim_date(staging_orders: DataFrame) -> DataFrame:
    """One row per calendar date with an order (not a dense calendar).

    ``dateid`` is the yyyymmdd smart key, so facts derive it from the order
    date without a lookup.  Orders without a date give one extra row of NULLs
    keyed ``UNKNOWN_DATE_ID``.  ``distinct`` aggregates partially before its
    shuffle, so the shuffle carries at most one row per date per task.
    """
    days = staging_orders.select(F.to_date("orderdate").alias("date")).distinct()
    parts = dates.date_parts(F.col("date"))
    keyed = days.select(
        F.coalesce(dates.date_key(F.col("date")), F.lit(dates.UNKNOWN_DATE_ID)).alias("dateid"),
        "date", *[parts[c].alias(c) for c in ("day", "month", "year", "quarter", "weekofyear")])
    return _project(keyed, DIM_DATE)


@dataclass
class Dimensions:
    customer: DataFrame
    product: DataFrame
    category: DataFrame
    employee: DataFrame
    shipper: DataFrame
    supplier: DataFrame
    date: DataFrame

    def as_tables(self) -> dict[str, DataFrame]:
        return {"dimdate": self.date, "dimcustomer": self.customer, "dimproduct": self.product,
                "dimemployee": self.employee, "dimcategory": self.category,
                "dimshipper": self.shipper, "dimsupplier": self.supplier}


def build_dimensions(staging: dict[str, DataFrame]) -> Dimensions:
    return Dimensions(
        customer=dim_customer(staging["staging_customers"]),
        product=dim_product(staging["staging_products"]),
        category=dim_category(staging["staging_categories"]),
        employee=dim_employee(staging["staging_employees"]),
        shipper=dim_shipper(staging["staging_shippers"]),
        supplier=dim_supplier(staging["staging_suppliers"]),
        date=dim_date(staging["staging_orders"]),
    )


def _lookup(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Replace ``column`` by the matching key of ``keys``, NULL when none matches.

    The lookup side is made distinct: keys are unique after staging checks,
    and saying so lets the optimizer drop the whole left join from plans that
    never read ``column`` (a report on categories skips the employee lookup).
    """
    found = keys.select(F.col(key).alias("_lk_key")).where(F.col("_lk_key").isNotNull()).distinct()
    return (df.join(found, df[column] == found["_lk_key"], "left")
            .drop(column).withColumnRenamed("_lk_key", column))


def sales_orders(staging: dict[str, DataFrame]) -> DataFrame:
    """Orders that facts can refer to, with the keys that their lines take over.

    The order's customer exists; employee and shipper keys come from the lookup side and are NULL on a
    miss.  ``dateid`` is set only for orders placed exactly at midnight.
    """
    orders = staging["staging_orders"].select(
        "orderid", "customerid", "employeeid", "shipperid",
        dates.midnight_date_key(F.col("orderdate")).alias("dateid"))
    customers = staging["staging_customers"].select("customerid")
    orders = orders.join(customers, "customerid")
    orders = _lookup(orders, "employeeid", staging["staging_employees"], "employeeid")
    return _lookup(orders, "shipperid", staging["staging_shippers"], "shipperid")


def sales_products(staging: dict[str, DataFrame]) -> DataFrame:
    """Products with their category and supplier keys, NULL on a miss."""
    products = staging["staging_products"].select("productid", "categoryid", "supplierid")
    products = _lookup(products, "categoryid", staging["staging_categories"], "categoryid")
    return _lookup(products, "supplierid", staging["staging_suppliers"], "supplierid")


def join_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales fact rows of order lines, without ``salesid``; lines without an order or product drop out."""
    joined = lines.join(orders, "orderid").join(products, "productid")
    net = money.net_amount(F.col("qty"), F.col("unitprice"), F.col("discount"))
    return joined.select(
        "orderid", "dateid", "customerid", "productid", "employeeid", "categoryid",
        "shipperid", "supplierid", "qty",
        F.col("qty").cast("int").alias("quantitysold"), "unitprice", "discount",
        net.alias("totalamount"), money.tax_amount(net).alias("taxamount"))


def fact_sales_lines(staging: dict[str, DataFrame]) -> DataFrame:
    """Sales fact rows without ``salesid``, keeping ``orderid`` for ordering.

    One row per order line whose order exists, whose order's customer exists
    and whose product exists; repeated lines each give a row.
    """
    return join_lines(staging["staging_order_details"], sales_orders(staging), sales_products(staging))


def keyed_sales(staging: dict[str, DataFrame], start: int = 1) -> DataFrame:
    """The sales fact with ``salesid`` numbered in order-line order, and the ``orderid`` of every row."""
    keyed = assign_keys(fact_sales_lines(staging), "salesid", LINE_ORDER, start=start)
    return keyed.select(*[F.col(c.name).cast(c.dtype) for c in FACT_SALES.columns], "orderid")


def fact_sales(staging: dict[str, DataFrame], start: int = 1) -> DataFrame:
    """The sales fact with ``salesid`` numbered in order-line order."""
    return keyed_sales(staging, start).drop("orderid")


def sales_rows(staging: dict[str, DataFrame]) -> DataFrame:
    """The sales fact's columns without ``salesid``, as the reports read them.

    No report reads ``salesid`` itself: it is unique and never NULL, so its
    counts and distinct counts equal row counts.
    """
    return fact_sales_lines(staging).select(*[c.name for c in FACT_SALES.columns[1:]])


# Tables of the row-count audit, in report order.
AUDITED_TABLES = [
    "dimdate", "dimcustomer", "dimproduct", "dimemployee", "dimcategory", "dimshipper",
    "dimsupplier", "factsales", "staging_customers", "staging_products", "staging_categories",
    "staging_employees", "staging_shippers", "staging_suppliers", "staging_order_details",
]


def row_count_audit(tables: dict[str, DataFrame], staging_orders: DataFrame) -> DataFrame:
    """Row counts across the layers, plus the number of distinct order timestamps.

    16 rows of (table_name, record_count).  The last row counts distinct
    non-NULL ``orderdate`` values, not orders.
    """
    frames = [tables[name].agg(F.count(F.lit(1)).alias("record_count"))
              .select(F.lit(name).alias("table_name"), "record_count")
              for name in AUDITED_TABLES]
    frames.append(staging_orders.agg(F.count_distinct("orderdate").alias("record_count"))
                  .select(F.lit("staging_orders_unique_orderdates").alias("table_name"),
                          "record_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", F.col("record_count").cast("bigint"))


def dimension_keys(dims: Dimensions) -> list[tuple[str, DataFrame]]:
    """(fact key, dimension) pairs checked by the broken-reference audit."""
    return [("dateid", dims.date), ("customerid", dims.customer), ("productid", dims.product),
            ("employeeid", dims.employee), ("categoryid", dims.category),
            ("shipperid", dims.shipper), ("supplierid", dims.supplier)]
