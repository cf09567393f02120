"""Statement-log statistics: call counts, planning time and latency percentiles.

The log has one row per executed statement; a few statements account for most
rows (the busiest about a third).  Every rollup here is a grouped aggregate,
which Spark computes partially on each task before the shuffle, so a hot
statement arrives at its reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def statement_stats(log: DataFrame, time_column: str = "plan_time_ms") -> DataFrame:
    """One row per exact query text: calls and total planning time (NULLs ignored).

    ``time_column="exec_time_ms"`` totals execution time instead (the column
    keeps the name ``total_plan_time`` so the reports read it the same way).
    """
    return log.groupBy("query").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(time_column).cast("double").alias("total_plan_time"))


def most_frequent_statements(stats: DataFrame) -> DataFrame:
    """Statements by number of calls, most frequent first."""
    return stats.select("query", "calls").orderBy(F.col("calls").desc(), F.col("query").asc())


def slowest_statements(stats: DataFrame) -> DataFrame:
    """Statements by average then total planning time per call, slowest first, NULLs first."""
    out = stats.select("query", F.col("total_plan_time").alias("total_time"),
                       (F.col("total_plan_time") / F.col("calls")).alias("avg_time"))
    return out.orderBy(F.col("avg_time").desc_nulls_first(), F.col("total_time").desc_nulls_first(),
                       F.col("query").asc())


def latency_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of execution time per statement id.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error at
    most 1/accuracy of the group's size and returns values from the group;
    asking for the three quantiles in one call keeps them ordered.
    """
    q = F.percentile_approx("exec_time_ms", [0.5, 0.95, 0.99], accuracy)
    agg = log.groupBy("queryid").agg(F.count(F.lit(1)).alias("calls"), q.alias("p"))
    return agg.select("queryid", "calls", F.col("p")[0].alias("p50_ms"),
                      F.col("p")[1].alias("p95_ms"), F.col("p")[2].alias("p99_ms"))
