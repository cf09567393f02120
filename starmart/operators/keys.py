"""Repeatable, gap-free surrogate keys in a fixed sort order.

``row_number() over (order by ...)`` would give the right numbers but runs in a
single task.  ``assign_keys`` gets the same numbers with work spread over the
cluster:

1. Range-partition the rows on the sort key and sort within partitions, so
   partition i holds a contiguous slice of the global order.  A tie-breaker
   taken from each row's input position lets the range partitioner split even
   a run of identical rows (or one hot leading key) across partitions.
2. Checkpoint the result.  This fixes the partition boundaries, which are
   sampled, and the order inside each partition, and cuts the lineage so a
   lost executor re-reads the checkpoint instead of re-sampling.
3. Count rows per partition (one small row per partition), turn the counts
   into starting offsets, broadcast them, and number each row as offset +
   position.

Identical rows get consecutive keys in no particular order among themselves;
the key of every distinct row value does not depend on how the input was
split or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _sort_columns(order_by: list[str | Column]) -> list[Column]:
    cols = []
    for c in order_by:
        cols.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return cols


def assign_keys(df: DataFrame, key: str, order_by: list[str | Column], start: int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``key``: ``start``, ``start + 1``, ... in ascending ``order_by`` order.

    ``order_by`` items are column names (ascending, NULLs last) or sort
    expressions.  ``start`` continues an existing key sequence (see
    ``next_key_start``).  The session must have a checkpoint folder
    (``spark.checkpoint.dir``).
    """
    return assign_keys_counted(df, key, order_by, start, num_partitions)[0]


def assign_keys_counted(df: DataFrame, key: str, order_by: list[str | Column], start: int = 1,
                        num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """``assign_keys`` that also returns the number of rows numbered."""
    spark = df.sparkSession
    sort_cols = _sort_columns(order_by) + [F.col("_sk_tie").asc()]
    tied = df.withColumn("_sk_tie", F.monotonically_increasing_id())
    if num_partitions:
        ranged = tied.repartitionByRange(num_partitions, *sort_cols)
    else:
        ranged = tied.repartitionByRange(*sort_cols)
    ranged = ranged.sortWithinPartitions(*sort_cols).checkpoint(eager=True)

    mask = (1 << _POSITION_BITS) - 1
    positioned = (ranged
                  .withColumn("_sk_mid", F.monotonically_increasing_id())
                  .withColumn("_sk_part", F.shiftright("_sk_mid", _POSITION_BITS))
                  .withColumn("_sk_pos", F.col("_sk_mid").bitwiseAND(F.lit(mask))))
    # One row per partition (bounded by the partition count, like the sizes
    # zipWithIndex gathers): turned into starting offsets on the driver.
    sizes = sorted((r[0], r[1]) for r in
                   positioned.groupBy("_sk_part").agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for part, size in sizes:
        offsets.append((part, total))
        total += size
    table = spark.createDataFrame(offsets or [(0, 0)], "_sk_part long, _sk_offset long")
    keyed = positioned.join(F.broadcast(table), "_sk_part")
    keyed = keyed.withColumn(
        key, (F.lit(int(start)) + F.col("_sk_offset") + F.col("_sk_pos")).cast("bigint"))
    return keyed.drop("_sk_tie", "_sk_mid", "_sk_part", "_sk_pos", "_sk_offset"), total


def next_key_start(existing: DataFrame | None, key: str) -> int:
    """One above the largest ``key`` of ``existing`` (1 when it is empty or absent)."""
    if existing is None:
        return 1
    top = existing.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1
