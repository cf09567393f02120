"""Data-mart jobs: the supplier-purchase snapshot and the product-sales fact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import JobContext
from starmart.operators.keys import next_key_start
from starmart.operators.quality import ConstraintViolation
from starmart.plans import marts
from starmart.sources.store import StagedTable

SNAPSHOTS = "factsupplierpurchases"
PRODUCT_SALES = "factproductsales"


def _stage_snapshot(ctx: JobContext, day: date) -> StagedTable:
    """Write the snapshot table with the rows of ``day`` replaced; fail on unknown suppliers."""
    snapshot = marts.supplier_purchases_rows(ctx.staging["staging_order_details"],
                                             ctx.staging["staging_products"], day)
    bad = marts.unknown_suppliers(snapshot, ctx.staging["staging_suppliers"]).limit(1).count()
    if bad:
        raise ConstraintViolation("supplier snapshot names a NULL or unknown supplier")
    kept = None
    if ctx.store.exists(SNAPSHOTS):
        kept = ctx.store.read(SNAPSHOTS).where(F.col("purchasedate") != F.lit(day))
    keyed = marts.supplier_purchases(snapshot, start=next_key_start(kept, "purchaseid"))
    table = keyed if kept is None else kept.unionByName(keyed)
    return ctx.store.stage(SNAPSHOTS, table)


def _stage_product_sales(ctx: JobContext) -> StagedTable:
    """Write the product-sales fact; fail before publishing if a line has no date key."""
    fact = marts.product_sales(ctx.staging["staging_order_details"], ctx.staging["staging_orders"],
                               ctx.staging["staging_products"])
    staged = ctx.store.stage(PRODUCT_SALES, fact)
    missing = ctx.store.read_staged(staged).where(F.col("dateid").isNull()).limit(1).count()
    if missing:
        raise ConstraintViolation("product-sales lines without a date key; nothing published")
    return staged


def fact_supplier_purchases(spark: SparkSession, source_dir: str, as_of: date | None = None) -> DataFrame:
    """Write the supplier-purchase snapshot of ``as_of`` and return that snapshot's rows."""
    ctx = JobContext(spark, source_dir)
    day = marts.load_date(as_of)
    ctx.store.publish([_stage_snapshot(ctx, day)])
    return ctx.store.read(SNAPSHOTS).where(F.col("purchasedate") == F.lit(day))


def fact_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product-sales fact, replacing an earlier build."""
    ctx = JobContext(spark, source_dir)
    ctx.store.publish([_stage_product_sales(ctx)])
    return ctx.store.read(PRODUCT_SALES)


def data_mart_build(spark: SparkSession, source_dir: str, as_of: date | None = None,
                    root: str | None = None) -> DataFrame:
    """Write both mart facts together and return their row counts.

    Nothing is published unless both tables pass their checks.  With ``root``
    they are built from, and kept with, the warehouse published there.
    """
    ctx = JobContext(spark, source_dir, root, published=root is not None)
    day = marts.load_date(as_of)
    ctx.store.publish([_stage_snapshot(ctx, day), _stage_product_sales(ctx)])
    snap = ctx.store.read(SNAPSHOTS).where(F.col("purchasedate") == F.lit(day))
    facts = ctx.store.read(PRODUCT_SALES)
    return (snap.agg(F.count(F.lit(1)).alias("record_count"))
            .select(F.lit(SNAPSHOTS).alias("table_name"), "record_count")
            .unionByName(facts.agg(F.count(F.lit(1)).alias("record_count"))
                         .select(F.lit(PRODUCT_SALES).alias("table_name"), "record_count")))
