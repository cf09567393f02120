"""Statement-log statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import JobContext
from starmart.plans import statements as S


def _log(ctx: JobContext) -> DataFrame:
    return ctx.source("statement_log")


def statement_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.statement_stats(_log(JobContext(spark, source_dir)))


def most_frequent_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.most_frequent_statements(S.statement_stats(_log(JobContext(spark, source_dir))))


def slowest_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.slowest_statements(S.statement_stats(_log(JobContext(spark, source_dir))))


def statement_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.latency_percentiles(_log(JobContext(spark, source_dir)))


def statement_stats_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the statistics table and both reports from it, published together."""
    ctx = JobContext(spark, source_dir)
    staged = ctx.store.stage("statement_stats", S.statement_stats(_log(ctx)))
    stats = ctx.store.read_staged(staged)
    reports = [ctx.store.stage("most_frequent_statements", S.most_frequent_statements(stats)),
               ctx.store.stage("slowest_statements", S.slowest_statements(stats))]
    ctx.store.publish([staged, *reports])
    return ctx.store.read("statement_stats")
