"""Type 2 employee history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import JobContext
from starmart.operators import history
from starmart.plans import employee_sales

HISTORY = "dimemployee_history"


def _changes(ctx: JobContext) -> DataFrame:
    return ctx.source("employee_change")


def _current_values(ctx: JobContext) -> DataFrame:
    return ctx.dims.employee.select("employeeid", "title", "address", "city")


def scd2_initialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee dimension as a history with one open version per employee."""
    ctx = JobContext(spark, source_dir)
    return history.initialize(ctx.dims.employee)


def scd2_detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each counted change in the feed changes a tracked attribute."""
    ctx = JobContext(spark, source_dir)
    return history.detect_changes(_current_values(ctx), _changes(ctx))


def scd2_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version after applying the whole change feed to the initial history."""
    ctx = JobContext(spark, source_dir)
    return history.apply_changes(history.initialize(ctx.dims.employee), _changes(ctx))


def employee_history_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the history from the dimension and the whole feed, and write it."""
    ctx = JobContext(spark, source_dir)
    built = history.apply_changes(history.initialize(ctx.dims.employee), _changes(ctx))
    return ctx.store.write(HISTORY, built)


def sales_by_employee_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales credited to the employee version in force on each order date.

    Sales are first summed per (employee, order date), at most one row per
    employee per calendar day, then matched to versions with an as-of pass.
    """
    ctx = JobContext(spark, source_dir)
    versions = history.apply_changes(history.initialize(ctx.dims.employee, keyed=False),
                                     _changes(ctx), keyed=False)
    days = ctx.dims.date.select("dateid", F.to_timestamp_ntz("date").alias("orderdate"))
    sales = ctx.sales.select("employeeid", "dateid", "totalamount").join(days, "dateid")
    return employee_sales.sales_by_version(versions, employee_sales.daily_sales(sales))
