"""Reading source tables and staging them by column position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import TableSpec


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table (``<source_dir>/<name>.parquet``)."""
    return spark.read.parquet(source_path(source_dir, name))


def stage(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Copy ``source`` into ``spec`` by column position, casting to the declared types.

    Column i of the source fills column i of the staging table whatever the
    source calls it.  Values are not trimmed or filtered; the cast is the only
    change.  Width and key rules are checked separately (see
    ``starmart.operators.quality.staging_violations``) before publishing.
    """
    if len(source.columns) != len(spec.columns):
        raise ValueError(
            f"{spec.name}: source has {len(source.columns)} columns, "
            f"staging declares {len(spec.columns)}")
    positional = source.toDF(*spec.names)
    return positional.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])
