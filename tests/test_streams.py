"""Streams stopped and resumed end with the batch jobs' results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F


def split_source(spark, source_dir: str, name: str, parts: int, order: str) -> str:
    """Write a source table as several files, oldest rows first, for a file stream."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    low, high = df.agg(F.min(order), F.max(order)).first()
    bucket = F.floor((F.col(order) - F.lit(low)) * parts / F.lit(high - low + 1))
    for i in range(parts):
        part = df.where(bucket == i)
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder + "/*"


def without_first(df):
    """Rows without their first column (a surrogate key that may differ)."""
    return [tuple(r)[1:] for r in df.collect()]


def test_replayed_batch_takes_the_place_of_the_first(spark):
    from starmart.streaming.employee_sales import BatchLog

    rows = spark.createDataFrame([(1, "a")], "id int, name string")
    log = BatchLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), rows.schema)
    for batch in (0, 1, 1, 0):
        log.put(batch, rows)
    log.put(2, rows.limit(0))
    assert log.read().count() == 2
