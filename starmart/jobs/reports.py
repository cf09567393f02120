"""Report jobs over the star schema built from a source folder.

By default the reports read the sales fact and dimensions as lazy plans over
the staged sources, so each job is one Spark query from the source files to
the result: Catalyst prunes every column the report does not use down to the
Parquet scan, and dimension lookups a report does not need are dropped from
the plan.  With ``published=True`` they read the tables of the last published
warehouse build instead, which is how a team runs many reports over one
build.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL
from starmart.jobs.common import JobContext
from starmart.jobs.marts import PRODUCT_SALES, SNAPSHOTS, data_mart_build, fact_supplier_purchases
from starmart.jobs.warehouse import warehouse_build
from starmart.plans import marts, reports


def top_products_by_transactions(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.top_products_by_transactions(ctx.sales, ctx.dims.product, ctx.dims.category)


def customer_activity_ranking(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.customer_activity_ranking(ctx.sales, ctx.dims.customer, ctx.dims.product,
                                             ctx.dims.category)


def first_week_sales(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.first_week_sales(ctx.sales, ctx.dims.date)


def weekly_category_sales(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.weekly_category_sales(ctx.sales, ctx.dims.date, ctx.dims.product,
                                         ctx.dims.category)


def average_sale_by_category_country(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.average_sale_by_category_country(ctx.sales, ctx.dims.product,
                                                    ctx.dims.customer, ctx.dims.date)


def median_sale_by_category_country(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.median_sale_by_category_country(ctx.sales, ctx.dims.product,
                                                   ctx.dims.customer, ctx.dims.date)


def category_quantity_ranking(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.category_quantity_ranking(ctx.sales, ctx.dims.product, ctx.dims.category)


def supplier_spending(spark: SparkSession, source_dir: str, as_of: date | None = None,
                      published: bool = False) -> DataFrame:
    """Spending per supplier name over all written snapshots; the first is written if there is none."""
    ctx = JobContext(spark, source_dir, published=published)
    if not ctx.store.exists(SNAPSHOTS):
        fact_supplier_purchases(spark, source_dir, as_of)
        ctx = JobContext(spark, source_dir, published=published)
    return reports.supplier_spending(ctx.store.read(SNAPSHOTS), ctx.dims.supplier)


def supplier_product_costs(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.supplier_product_costs(ctx.staging["staging_order_details"],
                                          ctx.staging["staging_products"], ctx.dims.supplier)


def supplier_top_products(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.supplier_top_products(ctx.staging["staging_order_details"],
                                         ctx.staging["staging_products"], ctx.dims.supplier)


def _product_sales(ctx: JobContext) -> DataFrame:
    return marts.product_sales_rows(ctx.staging["staging_order_details"],
                                    ctx.staging["staging_orders"], ctx.staging["staging_products"])


def top_selling_products(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.top_selling_products(_product_sales(ctx), ctx.dims.product)


def category_sales_trends(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.category_sales_trends(_product_sales(ctx), ctx.dims.product,
                                         ctx.dims.category, ctx.dims.date)


def inventory_valuation(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.inventory_valuation(ctx.dims.product)


def supplier_performance(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.supplier_performance(_product_sales(ctx), ctx.dims.product, ctx.dims.supplier)


def employee_sales_performance(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.employee_sales_performance(ctx.sales, ctx.dims.employee)


def monthly_category_sales(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.monthly_category_sales(ctx.sales, ctx.dims.date, ctx.dims.category)


def quarterly_top_products(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.quarterly_top_products(ctx.sales, ctx.dims.date, ctx.dims.product)


def customer_sales_overview(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.customer_sales_overview(ctx.sales, ctx.dims.customer)


def monthly_sales_growth(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    ctx = JobContext(spark, source_dir, published=published)
    return reports.monthly_sales_growth(ctx.sales, ctx.dims.date)


def category_sales_trend_fit(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Least-squares trend of each category's monthly net sales."""
    ctx = JobContext(spark, source_dir, published=published)
    monthly = reports.monthly_category_sales(ctx.sales, ctx.dims.date, ctx.dims.category)
    return reports.sales_trend_fit(monthly)


def shipper_delivery_performance(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Orders, late shipments and mean delay per shipper."""
    ctx = JobContext(spark, source_dir, published=published)
    return reports.shipper_delivery_performance(ctx.staging["staging_orders"], ctx.dims.shipper)


def _mart_reports(ctx: JobContext) -> dict[str, tuple[DataFrame, str]]:
    """The reports over the written warehouse and marts, each with the column that is summed as a control."""
    dims, lines, products = ctx.dims, ctx.staging["staging_order_details"], ctx.staging["staging_products"]
    product_sales = ctx.store.read(PRODUCT_SALES)
    return {
        "supplier_spending": (reports.supplier_spending(ctx.store.read(SNAPSHOTS), dims.supplier), "totalspend"),
        "supplier_product_costs": (reports.supplier_product_costs(lines, products, dims.supplier), "totalspend"),
        "supplier_top_products": (reports.supplier_top_products(lines, products, dims.supplier), "totalspend"),
        "top_selling_products": (reports.top_selling_products(product_sales, dims.product), "totalrevenue"),
        "category_sales_trends": (reports.category_sales_trends(product_sales, dims.product, dims.category, dims.date),
                                  "totalrevenue"),
        "inventory_valuation": (reports.inventory_valuation(dims.product), "inventoryvalue"),
        "supplier_performance": (reports.supplier_performance(product_sales, dims.product, dims.supplier),
                                 "totalrevenuegenerated"),
        "employee_sales_performance": (reports.employee_sales_performance(ctx.sales, dims.employee), "totalsales"),
        "monthly_category_sales": (reports.monthly_category_sales(ctx.sales, dims.date, dims.category), "totalsales"),
        "quarterly_top_products": (reports.quarterly_top_products(ctx.sales, dims.date, dims.product),
                                   "totalquantitysold"),
        "customer_sales_overview": (reports.customer_sales_overview(ctx.sales, dims.customer), "totalspent"),
        "monthly_sales_growth": (reports.monthly_sales_growth(ctx.sales, dims.date), "totalsales"),
    }


def mart_reports_build(spark: SparkSession, source_dir: str, as_of: date | None = None,
                       root: str | None = None) -> DataFrame:
    """Build the warehouse and both marts once, write all mart reports from them, and return sizes and totals.

    The reports are kept with a warehouse of their own (``root``) and published together once all are
    written: if one fails, the old ones stay.
    """
    root = root or f"{JobContext(spark, source_dir).root}/mart_reports"
    warehouse_build(spark, source_dir, root)
    data_mart_build(spark, source_dir, as_of, root)
    ctx = JobContext(spark, source_dir, root, published=True)
    built = _mart_reports(ctx)
    ctx.store.publish(list(ctx.store.stage_many({f"report_{name}": df for name, (df, _) in built.items()}).values()))
    return reduce(DataFrame.unionByName, [
        ctx.store.read(f"report_{name}").agg(F.count(F.lit(1)).alias("row_count"),
                                             F.sum(column).cast(TOTAL).alias("control_total"))
        .select(F.lit(name).alias("report_name"), "row_count", "control_total") for name, (_, column) in built.items()])
