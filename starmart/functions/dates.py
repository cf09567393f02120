"""Date expressions used by the warehouse and the partition jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# dateid of the date dimension's row for orders without a date; every real
# date key (yyyymmdd) is larger.
UNKNOWN_DATE_ID = 1


def date_key(date: Column) -> Column:
    """Smart key of a calendar date: yyyymmdd as a number (2023-01-07 -> 20230107)."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("bigint")


def midnight_date_key(ts: Column) -> Column:
    """Date key of a timestamp that is exactly midnight, else NULL.

    The fact loads match an order timestamp against the calendar dates of the
    date dimension, so only orders placed at midnight find their date.
    """
    day = F.to_date(ts)
    return F.when(ts == F.to_timestamp_ntz(day), date_key(day))


def date_parts(date: Column) -> dict[str, Column]:
    """Day, month, year, quarter and ISO 8601 week of ``date``."""
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
        "weekofyear": F.weekofyear(date),
    }


def month_start(date: Column) -> Column:
    """First day of the month of ``date``."""
    return F.trunc(date, "month")


def month_label(prefix: str, month: Column) -> Column:
    """``<prefix>YYYY_MM`` for the month of ``month`` (sales_data_2023_01)."""
    return F.concat(F.lit(prefix), F.date_format(month, "yyyy_MM"))
