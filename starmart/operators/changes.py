"""Row changes as DataFrame rewrites: update and delete with SQL semantics.

Parquet tables cannot be updated in place, so a change is a new version of the
table: ``update_where`` and ``delete_where`` return it as a DataFrame, and a
job writes it with ``TableStore`` so readers switch only once it is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, predicate: Column | None, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``predicate`` is TRUE (everywhere when it is None).

    All right-hand sides see the row's old values, as in SQL ``UPDATE``; a NULL
    predicate leaves the row unchanged.
    """
    hit = F.lit(True) if predicate is None else F.coalesce(predicate, F.lit(False))
    new = {c: F.when(hit, value).otherwise(F.col(c)) for c, value in assignments.items()}
    return df.select(*[new[c].cast(df.schema[c].dataType).alias(c) if c in new else F.col(c)
                       for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is TRUE; rows where it is FALSE or NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def insert_rows(df: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Append ``rows`` by column name, casting to the table's types.

    Columns ``rows`` lacks take their entry in ``defaults``, else NULL.
    """
    defaults = defaults or {}
    cols = [(F.col(c) if c in rows.columns else defaults.get(c, F.lit(None)))
            .cast(df.schema[c].dataType).alias(c) for c in df.columns]
    return df.unionByName(rows.select(*cols))


def alter_table(df: DataFrame, add: dict[str, Column] | None = None,
                key: list[str] | None = None) -> DataFrame:
    """Add columns filled with their defaults and, optionally, check a new key.

    ``add`` maps new column names to default expressions (typed literals).
    With ``key``, a repeated or NULL key value raises ``ConstraintViolation``,
    as replacing a primary key would.
    """
    from starmart.operators.quality import ConstraintViolation

    out = df.withColumns(add or {})
    if key:
        nulls = out.where(" OR ".join(f"`{k}` IS NULL" for k in key)).limit(1).count()
        repeated = out.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
        if nulls or repeated:
            raise ConstraintViolation(f"new key {key} is NULL or repeated")
    return out
