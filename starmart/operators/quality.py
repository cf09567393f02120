"""Constraint checks and audits, as DataFrame jobs.

Spark's Parquet tables enforce neither NOT NULL, keys, foreign keys nor string
widths, so these checks stand in for them.  Each check returns its violations
as a DataFrame; ``require_clean`` turns violations into an error before a
writer publishes.  Checks aggregate first and compare afterwards, so a hot key
is collapsed by the map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import TableSpec


class ConstraintViolation(RuntimeError):
    """Raised when a table breaks a declared constraint and must not be published."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: (table_name, column_name, null_count), in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stacked}) as (column_name, null_count)"),
    ).select("table_name", "column_name", F.col("null_count").cast("bigint"))


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-NULL key values held by more than one row: (table_name, key_value, copies)."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), F.col("key_value").cast("bigint"),
                    "copies"))


def missing_references(child: DataFrame, child_label: str, column: str,
                       parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child values without a parent row: (child, key_value, rows).

    The child side is counted per value before the anti-join, so the join sees
    one row per distinct value however skewed the references are.
    """
    values = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(parent_key).alias("key_value")).where(F.col("key_value").isNotNull())
    return (values.join(keys.distinct(), "key_value", "left_anti")
            .select(F.lit(child_label).alias("child"), F.col("key_value").cast("bigint"), "rows"))


def width_violations(df: DataFrame, table: str, widths: list[tuple[str, str, int]]) -> DataFrame:
    """Values longer than a declared width, counted per column in one scan.

    ``widths`` holds (target column, source column, width) triples; lengths are
    in characters, NULL never counts and blanks do.
    """
    counts = df.agg(*[F.count_if(F.length(F.col(src)) > w).alias(f"c{i}")
                      for i, (_, src, w) in enumerate(widths)])
    stacked = ", ".join(f"'{tgt}', {w}, `c{i}`" for i, (tgt, _, w) in enumerate(widths))
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(widths)}, {stacked}) as (column_name, width, violations)"),
    ).select("table_name", "column_name", F.col("width").cast("int"),
             F.col("violations").cast("bigint"))


def spec_violations(df: DataFrame, spec: TableSpec) -> dict[str, int]:
    """Counts of NULL required values, over-wide strings and repeated or NULL keys."""
    checks = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in spec.required]
    checks += [F.count_if(F.length(F.col(c.name)) > c.width).alias(f"width:{c.name}")
               for c in spec.bounded if c.dtype.typeName() == "string"]
    row = df.agg(*checks).first() if checks else None
    found = {k: int(v) for k, v in (row.asDict().items() if row else []) if v}
    if spec.key:
        dup = (df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key]))
               .groupBy(*spec.key).count().where(F.col("count") > 1).limit(1).count())
        if dup:
            found["repeated key"] = int(dup)
    return found


def violations_of_tables(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> dict[str, dict[str, int]]:
    """``spec_violations`` for several tables, computed by one Spark job.

    Each table contributes a one-row scan aggregate (NULL and width counts)
    and a count of repeated keys; the pieces are unioned so all tables are
    checked side by side.
    """
    frames = []
    for name, spec in specs.items():
        df = tables[name]
        checks = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in spec.required]
        checks += [F.count_if(F.length(F.col(c.name)) > c.width).alias(f"width:{c.name}")
                   for c in spec.bounded if c.dtype.typeName() == "string"]
        if checks:
            labels = ", ".join(f"'{a}', `{a}`" for a in
                               [f"null:{c}" for c in spec.required] +
                               [f"width:{c.name}" for c in spec.bounded
                                if c.dtype.typeName() == "string"])
            frames.append(df.agg(*checks).select(
                F.lit(name).alias("table"),
                F.expr(f"stack({len(checks)}, {labels}) as (problem, n)")))
        if spec.key:
            keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key]))
            repeated = keyed.groupBy(*spec.key).count().where(F.col("count") > 1)
            frames.append(repeated.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table"), F.lit("repeated key").alias("problem"), "n"))
    found: dict[str, dict[str, int]] = {name: {} for name in specs}
    for row in _union(frames).where(F.col("n") > 0).collect():
        found[row["table"]][row["problem"]] = int(row["n"])
    return found


def require_clean(problems: dict[str, dict[str, int]]) -> None:
    """Raise ``ConstraintViolation`` listing every table with problems."""
    bad = {t: p for t, p in problems.items() if p}
    if bad:
        raise ConstraintViolation(f"constraint violations, nothing published: {bad}")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return _union(frames)


def broken_references(fact: DataFrame, dimensions: list[tuple[str, DataFrame]]) -> DataFrame:
    """Count fact rows with any key missing from its dimension, each row once.

    Follows SQL ``key NOT IN (select key from dim)``: a NULL key is broken only
    when the dimension is empty, and a missing key is not broken when the
    dimension's keys include a NULL.  Written as one left join per dimension on
    its distinct keys, so the planner can hash-join (or broadcast a small
    dimension) instead of running a nested-loop join per ``NOT IN``.  Whether
    each dimension is empty or holds a NULL key is read first, for all
    dimensions in one job (two numbers per dimension).
    """
    stats = _union([dim.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_if(F.col(key).isNull()).alias("nulls"))
                    .select(F.lit(i).alias("i"), "rows", "nulls")
                    for i, (key, dim) in enumerate(dimensions)])
    shape = {r["i"]: (r["rows"], r["nulls"]) for r in stats.collect()}
    flagged = fact.select(*[k for k, _ in dimensions])
    broken = []
    for i, (key, dim) in enumerate(dimensions):
        total, nulls = shape[i]
        probe = f"_found{i}"
        found = dim.select(F.col(key).alias(probe)).where(F.col(probe).isNotNull()).distinct()
        flagged = flagged.join(found, flagged[key] == found[probe], "left")
        if total == 0:
            broken.append(F.lit(True))
        elif nulls:
            broken.append(F.lit(False))
        else:
            broken.append(F.col(key).isNotNull() & F.col(probe).isNull())
    any_broken = reduce(lambda a, b: a | b, broken)
    return flagged.agg(F.count_if(any_broken).cast("bigint").alias("broken_record_count"))
