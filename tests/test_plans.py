"""Physical-plan checks: join strategies, pruning and pushdown the jobs rely on."""

from __future__ import annotations

import uuid
from datetime import date

from starmart.jobs import reports, warehouse
from starmart.jobs.common import JobContext
from starmart.operators import quality
from starmart.plans import warehouse as W


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broken_reference_audit_uses_no_nested_loops(spark, sf001):
    ctx = JobContext(spark, sf001)
    plan = plan_of(quality.broken_references(ctx.sales, W.dimension_keys(ctx.dims)))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_report_prunes_columns_and_unused_lookups(spark, sf001):
    plan = plan_of(reports.monthly_category_sales(spark, sf001))
    assert "src_employee" not in plan and "src_shipper" not in plan and "src_supplier" not in plan
    assert "PushedFilters" in plan
    for table, unused in [("src_salesorder", "shipname"), ("src_product", "productname")]:
        assert unused not in plan, (table, unused)


def test_top_k_reports_avoid_a_full_sort(spark, sf001):
    plan = plan_of(reports.top_products_by_transactions(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_fact_build_has_no_python(spark, sf001):
    plan = plan_of(warehouse.audit_row_counts(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
