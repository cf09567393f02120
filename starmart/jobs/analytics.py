"""Approximate and statistical analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import JobContext
from starmart.plans import analytics, baskets


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    return analytics.approx_distinct_customers_by_month(ctx.staging["staging_orders"])


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    return analytics.customer_segments(ctx.staging["staging_customers"], ctx.staging["staging_orders"],
                                       ctx.staging["staging_order_details"])


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often every two products are bought in the same order, and how much more often than chance."""
    ctx = JobContext(spark, source_dir)
    return baskets.bought_together(ctx.staging["staging_order_details"], ctx.staging["staging_orders"],
                                   ctx.staging["staging_products"])
