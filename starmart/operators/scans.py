"""Ordered scans over a dense global row number, split into fixed-size blocks.

Per-key window functions (``lag``, running ``max``) put every row of a key in
one task, so a key holding a third of the rows becomes a third of the job in a
single task.  Here rows are first numbered 0..n-1 in the scan order with
``assign_keys`` (which range-partitions, so it splits hot keys), and the scan
then runs over blocks of consecutive numbers:

* within a block, an ordinary window partitioned by block does the work --
  every block holds exactly ``block`` rows, so no task is larger than that;
* across blocks, a small table with one summary row per block (the block's
  last row, or its running maximum) carries state forward.  Its size is
  n / block rows, bounded by choosing ``block`` from n, and it is broadcast.

Because the order sorts by key first, "the previous row of the same key" and
"the latest matching row of the same key" are found by comparing the key of
the row found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys_counted

MIN_BLOCK = 1 << 16
MAX_BLOCKS = 1 << 14


def block_size(n: int) -> int:
    """Rows per block: at least MIN_BLOCK, and few enough blocks to broadcast."""
    return max(MIN_BLOCK, math.ceil(max(n, 1) / MAX_BLOCKS))


def number_rows(df: DataFrame, order: list[str | Column], column: str = "_g") -> tuple[DataFrame, int]:
    """Add a dense 0-based row number in ``order``; returns the frame and its block size."""
    numbered, n = assign_keys_counted(df, column, order, start=0)
    return numbered, block_size(n)


def previous_row(df: DataFrame, g: str, block: int, columns: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on row ``g - 1`` (NULL on row 0)."""
    blk = F.floor(F.col(g) / F.lit(block))
    with_blk = df.withColumn("_blk", blk)
    order = Window.partitionBy("_blk").orderBy(g)
    out = with_blk
    for c in columns:
        out = out.withColumn(f"_lag_{c}", F.lag(c).over(order))
    tails = (with_blk.groupBy("_blk")
             .agg(F.max_by(F.struct(*columns), F.col(g)).alias("_tail"))
             .select((F.col("_blk") + 1).alias("_blk"), "_tail"))
    out = out.join(F.broadcast(tails), "_blk", "left")
    starts_block = (F.col(g) % F.lit(block)) == 0
    for c in columns:
        out = out.withColumn(f"{prefix}{c}",
                             F.when(starts_block, F.col("_tail").getField(c)).otherwise(F.col(f"_lag_{c}")))
    return out.drop("_blk", "_tail", *[f"_lag_{c}" for c in columns])


def running_max(df: DataFrame, g: str, block: int, values: dict[str, Column]) -> DataFrame:
    """Add, for each name, the maximum of its expression over rows 0..g (NULLs skipped).

    Structs compare field by field, so the maximum of ``struct(g, x)`` over
    rows where a condition holds is the latest such row with its ``x``.
    """
    with_blk = df.withColumn("_blk", F.floor(F.col(g) / F.lit(block)))
    for name, expr in values.items():
        with_blk = with_blk.withColumn(f"_v_{name}", expr)
    upto = (Window.partitionBy("_blk").orderBy(g)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = with_blk
    for name in values:
        out = out.withColumn(f"_l_{name}", F.max(f"_v_{name}").over(upto))
    totals = with_blk.groupBy("_blk").agg(*[F.max(f"_v_{n}").alias(f"_t_{n}") for n in values])
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_blk", *[F.max(f"_t_{n}").over(earlier).alias(f"_c_{n}") for n in values])
    out = out.join(F.broadcast(carry), "_blk", "left")
    for name in values:
        out = out.withColumn(name, F.greatest(F.col(f"_l_{name}"), F.col(f"_c_{name}")))
    drop = ["_blk"] + [f"_{p}_{n}" for n in values for p in ("v", "l", "c")]
    return out.drop(*drop)
