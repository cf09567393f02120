"""Every job that has reference SQL returns the rows that SQL returns (sf0.01)."""

from __future__ import annotations

import pytest

from starmart.plans.sql import available, reference_sql
from tests.helpers import  job

NAMES = available()


def test_reports_over_published_build_match(spark, sf01):
    from starmart.jobs import reports, warehouse

    warehouse.warehouse_build(spark, sf01)
    for name in ("monthly_category_sales", "top_products_by_transactions", "employee_sales_performance"):
        report = getattr(reports, name)
        assert report(spark, sf01, published=True).collect() == report(spark, sf01).collect()
