"""Net sales credited to the version of the employee who made them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL
from starmart.operators import history
from starmart.schemas import MONEY


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sales per employee and order date, at most one row a day; ``sales`` has one row each."""
    return (sales.where(F.col("employeeid").isNotNull() & F.col("orderdate").isNotNull())
            .groupBy("employeeid", "orderdate")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("totalamount").cast(MONEY)).alias("amount")))


def sales_by_version(versions: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per employee version with sales; sales on days without a version drop out."""
    return (history.version_at(versions, daily, "orderdate")
            .groupBy("employeeid", "startdate", "enddate", "title", "address")
            .agg(F.sum("n").cast("bigint").alias("numberofsales"),
                 F.sum("amount").cast(TOTAL).alias("totalsales")))
