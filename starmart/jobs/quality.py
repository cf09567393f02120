"""Constraint-check jobs over the staged sources.

These report violations instead of failing, so a data team can see what a
load would reject before running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import JobContext
from starmart.operators import quality
from starmart.schemas import DIMENSION_SOURCES, STAGING_SOURCES

# Source table of each staging table, for labelling results by source name.
_SOURCE_OF = {name: src for name, (src, _) in STAGING_SOURCES.items()}

# References checked between sources: (child table, column, parent table, key).
REFERENCES = [
    ("src_orderdetail", "orderid", "src_salesorder", "orderid"),
    ("src_orderdetail", "productid", "src_product", "productid"),
    ("src_salesorder", "customerid", "src_customer", "customerid"),
    ("src_salesorder", "employeeid", "src_employee", "employeeid"),
    ("src_salesorder", "shipperid", "src_shipper", "shipperid"),
    ("src_product", "supplierid", "src_supplier", "supplierid"),
    ("src_product", "categoryid", "src_category", "categoryid"),
]


def _staged_by_source(ctx: JobContext) -> dict[str, DataFrame]:
    return {_SOURCE_OF[name]: df for name, df in ctx.staging.items()}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every required staging column, one row per column."""
    ctx = JobContext(spark, source_dir)
    frames = [quality.null_counts(ctx.staging[name], src, spec.required)
              for name, (src, spec) in STAGING_SOURCES.items()]
    return quality.union_all(frames)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary-key values of the staged sources."""
    ctx = JobContext(spark, source_dir)
    frames = [quality.repeated_keys(ctx.staging[name], src, spec.key[0])
              for name, (src, spec) in STAGING_SOURCES.items() if spec.key]
    return quality.union_all(frames)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL references to missing parent rows, one row per reference and value."""
    ctx = JobContext(spark, source_dir)
    tables = _staged_by_source(ctx)
    frames = [quality.missing_references(tables[child], f"{child}.{col}", col, tables[parent], key)
              for child, col, parent, key in REFERENCES]
    return quality.union_all(frames)


def check_type_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source values too long for the declared widths of the dimension columns."""
    ctx = JobContext(spark, source_dir)
    tables = _staged_by_source(ctx)
    frames = []
    for dim, (src, spec, renames) in DIMENSION_SOURCES.items():
        widths = [(c.name, renames.get(c.name, c.name), c.width) for c in spec.bounded]
        frames.append(quality.width_violations(tables[src], dim, widths))
    return quality.union_all(frames)
