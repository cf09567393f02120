"""What changed between two versions of a keyed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_differences(before: DataFrame | None, after: DataFrame, key: str, ignore: tuple[str, ...] = ()) -> DataFrame:
    """One row of ``added``, ``changed``, ``unchanged`` and ``missing``: rows of ``after``, and keys it lacks.

    ``key`` is unique in both versions; two NULL keys are the same key.  Text compares exactly, and NULL
    equals NULL only.  Columns in ``ignore`` aren't compared.  Without a version ``before``, all rows are
    added.  Both versions are shuffled once, by the key.
    """
    if before is None:
        return after.agg(F.count(F.lit(1)).alias("added"),
                         *[F.lit(0).cast("long").alias(c) for c in ("changed", "unchanged", "missing")])
    columns = [c for c in after.columns if c != key and c not in ignore]
    old = before.select(F.col(key).alias("_old_key"), *[F.col(c).alias(f"_old_{c}") for c in columns],
                        F.lit(True).alias("_in_old"))
    both = after.withColumn("_in_new", F.lit(True)).join(old, F.col(key).eqNullSafe(F.col("_old_key")), "full")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in columns], F.lit(True))
    kept = F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull()
    return both.agg(F.count_if(F.col("_in_old").isNull()).alias("added"), F.count_if(kept & ~same).alias("changed"),
                    F.count_if(kept & same).alias("unchanged"), F.count_if(F.col("_in_new").isNull()).alias("missing"))
