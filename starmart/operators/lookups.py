"""Adding one value of a lookup table to rows, as a scalar subquery does."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scalar_lookup(rows: DataFrame, table: DataFrame, match: dict[str, str], value: str,
                  name: str | None = None) -> DataFrame:
    """Add ``value`` of the row of ``table`` that matches, as ``name``; NULL if none does.

    ``match`` maps columns of ``rows`` to those of ``table``.  A NULL matches nothing.  The job fails when
    a row matches several lookup rows, even with equal values; repeated keys that no row asks for do no
    harm.  The lookup is counted per key before the join, so no row is ever doubled.
    """
    keys = [F.col(column).alias(f"_key{i}") for i, column in enumerate(match.values())]
    found = table.groupBy(*keys).agg(F.first(value).alias("_value"), F.count(F.lit(1)).alias("_matches"))
    same = reduce(lambda a, b: a & b, [rows[column] == found[f"_key{i}"] for i, column in enumerate(match)])
    message = F.concat(F.lit(f"several rows of the lookup match {', '.join(match)} = "),
                       F.concat_ws(", ", *[F.col(f"_key{i}").cast("string") for i in range(len(match))]))
    single = F.when(F.col("_matches") > 1, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return (rows.join(found, same, "left").where(single)
            .select(*[rows[c] for c in rows.columns], F.col("_value").alias(name or value)))
