"""Warehouse build jobs: staging, dimensions, the sales fact and their audits.

Each job takes a Spark session and the folder holding the source tables
(``<folder>/<name>.parquet``).  Jobs that build tables write them to the
warehouse folder of that source folder (see ``starmart.session``) and return
what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import JobContext
from starmart.operators import quality
from starmart.operators.differences import count_differences
from starmart.operators.keys import assign_keys
from starmart.operators.lookups import scalar_lookup as look_up
from starmart.plans import refresh, warehouse
from starmart.schemas import FACT_SALES, STAGING_ORDER_DETAILS, STAGING_SOURCES
from starmart.sources.store import StagedTable, TableStore
from starmart.sources.tables import stage

#: The sales fact with the order of each row, over the same files as ``factsales``.
SALES_LINES = "factsales_lines"
#: Keyed sources of which a later load brings a new extract.
EXTRACTS = {"staging_orders": ("next_salesorder", "orderid"), "staging_customers": ("next_customer", "customerid"),
            "staging_products": ("next_product", "productid"), "staging_employees": ("next_employee", "employeeid")}


def _validate_staging(staging: dict[str, DataFrame]) -> None:
    specs = {name: spec for name, (_, spec) in STAGING_SOURCES.items()}
    quality.require_clean(quality.violations_of_tables(staging, specs))


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
              .select(F.lit(name).alias("table_name"), "record_count")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def staging_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the eight sources by column position and report rows per staging table.

    Keys, required columns and declared widths are checked first; any
    violation fails the load and publishes nothing.  The eight tables are
    published together, replacing earlier loads.
    """
    ctx = JobContext(spark, source_dir)
    _validate_staging(ctx.staging)
    staged = ctx.store.stage_many(ctx.staging)
    ctx.store.publish(list(staged.values()))
    return _counts({name: ctx.store.read(name) for name in staged})


def _write_one(ctx: JobContext, name: str, df: DataFrame) -> DataFrame:
    return ctx.store.write(name, df)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dimproduct``."""
    ctx = JobContext(spark, source_dir)
    return _write_one(ctx, "dimproduct", ctx.dims.product)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dimcustomer``."""
    ctx = JobContext(spark, source_dir)
    return _write_one(ctx, "dimcustomer", ctx.dims.customer)


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dimcategory``."""
    ctx = JobContext(spark, source_dir)
    return _write_one(ctx, "dimcategory", ctx.dims.category)


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dimemployee``."""
    ctx = JobContext(spark, source_dir)
    return _write_one(ctx, "dimemployee", ctx.dims.employee)


def dim_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dimshipper``."""
    ctx = JobContext(spark, source_dir)
    return _write_one(ctx, "dimshipper", ctx.dims.shipper)


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dimsupplier``."""
    ctx = JobContext(spark, source_dir)
    return _write_one(ctx, "dimsupplier", ctx.dims.supplier)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dimdate``: one row per order date, with calendar parts."""
    ctx = JobContext(spark, source_dir)
    return _write_one(ctx, "dimdate", ctx.dims.date)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``factsales``, replacing an earlier build."""
    ctx = JobContext(spark, source_dir)
    return _write_one(ctx, "factsales", warehouse.fact_sales(ctx.staging))


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number every order line 1..n in (orderid, productid, qty, discount, unitprice) order."""
    ctx = JobContext(spark, source_dir)
    lines = ctx.staging["staging_order_details"]
    keyed = assign_keys(lines, "line_key", warehouse.LINE_ORDER)
    return keyed.select("line_key", *STAGING_ORDER_DETAILS.names)


def audit_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the seven dimensions, the sales fact and the staged sources."""
    ctx = JobContext(spark, source_dir)
    tables = {**ctx.dims.as_tables(), "factsales": ctx.sales, **ctx.staging}
    return warehouse.row_count_audit(tables, ctx.staging["staging_orders"])


def audit_broken_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of sales fact rows with a key missing from its dimension."""
    ctx = JobContext(spark, source_dir)
    return quality.broken_references(ctx.sales, warehouse.dimension_keys(ctx.dims))


def _publish_build(ctx: JobContext, staged: dict[str, StagedTable]) -> None:
    """Publish the staged tables together, if every key of the sales fact is in its dimension."""
    check = {name: ctx.store.read_staged(s) for name, s in staged.items()}
    built = warehouse.Dimensions(
        customer=check["dimcustomer"], product=check["dimproduct"], category=check["dimcategory"],
        employee=check["dimemployee"], shipper=check["dimshipper"], supplier=check["dimsupplier"],
        date=check["dimdate"])
    broken = quality.broken_references(check["factsales"], warehouse.dimension_keys(built)).first()[0]
    if broken:
        raise quality.ConstraintViolation(f"{broken} sales rows reference missing dimension rows")
    facts = staged["factsales"]
    ctx.store.publish([*(s for s in staged.values() if s is not facts),
                       replace(facts, schema=FACT_SALES.struct().json()), replace(facts, table=SALES_LINES)])


def warehouse_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage the sources, build the dimensions and the sales fact, and publish all 16 tables.

    Order of work: validate the staged sources; write staging, dimensions and
    the fact to new version folders; audit the written fact against the written
    dimensions; only then publish everything in one manifest.  A failure at
    any step leaves the previously published tables in place.  Returns the
    row-count audit of the published tables.  ``root`` is another folder to
    keep the warehouse in.
    """
    ctx = JobContext(spark, source_dir, root)
    _validate_staging(ctx.staging)
    staged = ctx.store.stage_many(ctx.staging)
    written = {name: ctx.store.read_staged(s) for name, s in staged.items()}
    dims = warehouse.build_dimensions(written)
    staged.update(ctx.store.stage_many(
        {**dims.as_tables(), "factsales": warehouse.keyed_sales(written)}))
    _publish_build(ctx, staged)
    published = {name: ctx.store.read(name) for name in staged}
    return warehouse.row_count_audit(published, published["staging_orders"])


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the next extracts into the published warehouse, and return its sales with their dates.

    New and changed rows replace those with their key in staging and dimensions; rows missing from an
    extract stay, as facts may refer to them.  Sales whose order, customer or product arrived late are
    added, and the keys of published sales are corrected; their ``salesid`` stays.  All tables are
    published together, so a failed run leaves the old ones readable, and a run without news publishes
    nothing.  The warehouse is built first if its tables aren't from one build.
    """
    ctx = JobContext(spark, source_dir, published=True)
    tables = [*STAGING_SOURCES, "factsales", SALES_LINES]
    if not all(map(ctx.store.exists, tables)) or len({ctx.store.current(t).version for t in tables}) > 1:
        warehouse_build(spark, source_dir)
        ctx = JobContext(spark, source_dir, published=True)
    old = ctx.staging
    changed = {name: stage(ctx.source(source), STAGING_SOURCES[name][1]).subtract(old[name]).checkpoint()
               for name, (source, _) in EXTRACTS.items()}
    if not all(rows.isEmpty() for rows in changed.values()):
        staged = ctx.store.stage_many({name: refresh.replace_rows(old[name], rows, EXTRACTS[name][1])
                                       for name, rows in changed.items()})
        merged = {**old, **{name: ctx.store.read_staged(s) for name, s in staged.items()}}
        _validate_staging(merged)
        facts = refresh.refresh_sales(ctx.store.read(SALES_LINES), old, merged, changed)
        staged.update(ctx.store.stage_many({**warehouse.build_dimensions(merged).as_tables(), "factsales": facts}))
        _publish_build(ctx, {**{name: ctx.store.current(name) for name in STAGING_SOURCES}, **staged})
    days = ctx.store.read("dimdate").select("dateid", "date")
    return ctx.store.read("factsales").join(days, "dateid", "left").select("salesid", "dateid", "date",
                                                                           *FACT_SALES.names[2:])


def dimension_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the dimensions of two loads, and count per load and table what changed since the last one.

    The second load takes products, customers and employees from their next extracts, and dates from the
    orders of both loads.
    """
    ctx = JobContext(spark, source_dir)
    store = TableStore(spark, ctx.scratch("dimension_change_audit"))
    extracts = {name: stage(ctx.source(source), STAGING_SOURCES[name][1]) for name, (source, _) in EXTRACTS.items()}
    orders = ctx.staging["staging_orders"].unionByName(extracts["staging_orders"])
    keys = {"dimdate": "date", "dimcustomer": "customerid", "dimproduct": "productid", "dimemployee": "employeeid",
            "dimcategory": "categoryid", "dimshipper": "shipperid", "dimsupplier": "supplierid"}
    counts, before = [], {}
    for load, staging in enumerate([ctx.staging, {**ctx.staging, **extracts, "staging_orders": orders}], 1):
        store.publish(list(store.stage_many(warehouse.build_dimensions(staging).as_tables()).values()))
        after = {name: store.read(name) for name in keys}
        counts += [count_differences(before.get(name), after[name], key, ignore=("dateid",))
                   .select(F.lit(load).alias("load_no"), F.lit(name).alias("table_name"), "added", "changed",
                           "unchanged", "missing") for name, key in keys.items()]
        before = after
    return reduce(DataFrame.unionByName, counts)


def scalar_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with the key of its date; orders that weren't placed at midnight have none."""
    ctx = JobContext(spark, source_dir)
    orders = ctx.staging["staging_orders"].select("orderid", "orderdate")
    return look_up(orders, ctx.dims.date, {"orderdate": "date"}, "dateid")
