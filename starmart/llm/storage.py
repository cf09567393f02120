"""Tables that a job writes between its steps, on storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.session import ensure_checkpoint_dir, warehouse_base


def folder_for(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the checkpoint folder."""
    folder = ensure_checkpoint_dir(spark, f"{warehouse_base(spark)}/_checkpoints")
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below the checkpoint folder and read it from there.

    Later steps then neither repeat the work nor need the executors that did it.
    """
    spark = table.sparkSession
    path = folder_for(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
