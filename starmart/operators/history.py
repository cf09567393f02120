"""Type 2 history of a dimension: versions that close and reopen on tracked changes.

A history row is one version of an entity, valid over ``[startdate, enddate)``;
the open version ends at 9999-12-31 and is flagged ``iscurrent``.  A batch of
changes (after-images of ``title``, ``address`` and ``city`` with a
``changed_at`` time and a ``change_id`` arrival number) is applied with set
operations instead of a per-row trigger:

1. Redelivered changes (same ``change_id``) count once; changes to unknown
   entities do nothing.
2. Each entity's current version and its changes form one sequence, ordered
   by (changed_at, change_id).  The previous row gives every change its
   previous title and address: a change is *tracked* when either differs from the previous
   value with both sides non-NULL.
3. A running count of tracked changes numbers the versions.  Within a
   version, the last change's title and address win (in-place overwrites).
   City follows in-place changes only: a new version keeps the city of the
   version it closes, so the city in force is that of the latest
   non-tracked row.
4. Each version starts at its opening change and ends where the next one
   starts.  Applying the batch at once gives the same versions as applying
   its changes one by one.

No step is a window partitioned by entity: the sequence is numbered in
(entity, time) order and scanned in fixed-size blocks (``scans``), so an
entity with a large share of the changes is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import scans
from starmart.operators.keys import assign_keys, next_key_start
from starmart.schemas import EMPLOYEE_HISTORY_COLUMNS, OPEN_END

KEY = "employeeid"
TRACKED = ("title", "address")
OVERWRITTEN = ("title", "address", "city")


def open_end() -> F.Column:
    return F.to_timestamp_ntz(F.lit(OPEN_END))


def initialize(dimension: DataFrame, start: int = 1, keyed: bool = True) -> DataFrame:
    """One open, current version per row: valid from the hire date at midnight.

    ``keyed=False`` leaves ``employeehistoryid`` NULL, for analyses that never
    read it and so need not pay for numbering.
    """
    opened = (dimension
              .withColumn("startdate", F.to_timestamp_ntz(F.col("hiredate")))
              .withColumn("enddate", open_end())
              .withColumn("iscurrent", F.lit(True)))
    if keyed:
        opened = assign_keys(opened, "employeehistoryid", [KEY], start=start)
    else:
        opened = opened.withColumn("employeehistoryid", F.lit(None).cast("bigint"))
    return opened.select(*EMPLOYEE_HISTORY_COLUMNS)


def counted_changes(changes: DataFrame, known: DataFrame) -> DataFrame:
    """Changes counted once per ``change_id`` and only for entities in ``known``."""
    once = changes.dropDuplicates(["change_id"])
    keys = known.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    return once.join(keys, KEY, "left_semi")


# History columns carried unchanged from a version to the versions after it.
CARRIED = [c for c in EMPLOYEE_HISTORY_COLUMNS if c not in (KEY, *OVERWRITTEN, "enddate", "iscurrent")]


def _sequence(current: DataFrame, changes: DataFrame) -> tuple[DataFrame, int]:
    """Current versions (kind 0) followed by their counted changes (kind 1), flagged.

    Rows are numbered ``_g`` in (employee, kind, changed_at, change_id) order
    and each change is compared with the row before it (``previous_row``), so
    a busy employee is spread over many tasks instead of one window.
    """
    present = [F.col(c) for c in CARRIED if c in current.columns]
    attrs = F.struct(*present) if present else F.struct(F.lit(0).alias("_none"))
    base = current.select(
        KEY, F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        *OVERWRITTEN, F.lit(0).alias("_kind"), attrs.alias("_attrs"))
    events = changes.select(
        KEY, "change_id", "changed_at", *OVERWRITTEN, F.lit(1).alias("_kind"),
        F.lit(None).cast(base.schema["_attrs"].dataType).alias("_attrs"))
    seq, block = scans.number_rows(base.unionByName(events), [KEY, "_kind", "changed_at", "change_id"])
    seq = scans.previous_row(seq, "_g", block, [KEY, *TRACKED])
    moved = [(F.col(f"prev_{c}").isNotNull() & F.col(c).isNotNull() & (F.col(f"prev_{c}") != F.col(c)))
             for c in TRACKED]
    tracked = (F.col("_kind") == 1) & (F.col(f"prev_{KEY}") == F.col(KEY)) & (moved[0] | moved[1])
    return seq.withColumn("is_change", F.coalesce(tracked, F.lit(False))), block


def detect_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """For each counted change: whether it changes a tracked attribute.

    ``current`` holds the entities' current values (``employeeid``, ``title``,
    ``address``, ``city``).  Output: change_id, employeeid, changed_at, is_change.
    """
    counted = counted_changes(changes, current)
    seq, _ = _sequence(current, counted)
    return seq.where(F.col("_kind") == 1).select("change_id", KEY, "changed_at", "is_change")


def apply_changes(history: DataFrame, changes: DataFrame, key_start: int | None = None,
                  keyed: bool = True) -> DataFrame:
    """Apply a batch of changes to a history, returning every version afterwards.

    Closed versions are kept as they are.  The current version of each changed
    entity is rebuilt from its changes: it may be overwritten in place, closed
    and followed by new versions, or both.  New versions get fresh
    ``employeehistoryid`` values from ``key_start`` (default: above the
    largest id in ``history``), or NULL with ``keyed=False``.

    Every row learns, by running maxima over the numbered sequence, the row
    that opened its version (the latest tracked change or the current
    version), the city in force (the latest non-tracked row) and the carried
    columns (the employee's current version).  Versions are then groups of
    rows with the same opening row; a version ends where the row after its
    last row opens the next version of the same employee.
    """
    current = history.where(F.col("iscurrent"))
    closed = history.where(~F.col("iscurrent"))
    counted = counted_changes(changes, current)
    seq, block = _sequence(current, counted)
    seq = scans.running_max(seq, "_g", block, {
        "_open": F.when(F.col("is_change") | (F.col("_kind") == 0), F.col("_g")),
        "_city": F.when(~F.col("is_change"), F.struct(F.col("_g").alias("g"), F.col("city").alias("city"))),
        "_base": F.when(F.col("_kind") == 0, F.struct(F.col("_g").alias("g"), F.col("_attrs").alias("a"))),
    })
    versions = seq.groupBy("_open").agg(
        F.max(KEY).alias(KEY),
        F.max_by(F.struct("title", "address", F.col("_city.city").alias("city")), "_g").alias("last"),
        F.max("_g").alias("_last_g"),
        F.min_by(F.struct("_kind", "changed_at"), "_g").alias("opener"),
        F.max_by(F.col("_base.a"), "_g").alias("attrs"))
    after = seq.select(F.col("_g").alias("_next_g"), F.col(KEY).alias("_next_key"),
                       F.col("changed_at").alias("_next_at"))
    versions = versions.join(after, versions["_last_g"] + 1 == after["_next_g"], "left")
    closed_at = F.when(F.col("_next_key") == F.col(KEY), F.col("_next_at"))
    from_current = F.col("opener._kind") == 0
    rebuilt = versions.select(
        F.when(from_current, F.col("attrs.employeehistoryid")).alias("employeehistoryid"),
        KEY, "_open", from_current.alias("_kept"),
        *[F.col(f"attrs.{c}").alias(c) for c in CARRIED if c not in ("employeehistoryid", "startdate")],
        F.col("last.title").alias("title"), F.col("last.address").alias("address"),
        F.col("last.city").alias("city"),
        F.when(from_current, F.col("attrs.startdate")).otherwise(F.col("opener.changed_at")).alias("startdate"),
        F.coalesce(closed_at, open_end()).alias("enddate"),
        closed_at.isNull().alias("iscurrent"))

    kept = rebuilt.where(F.col("_kept"))
    fresh = rebuilt.where(~F.col("_kept")).drop("employeehistoryid")
    if keyed:
        fresh = assign_keys(fresh, "employeehistoryid", [KEY, "_open"],
                            start=key_start or next_key_start(history, "employeehistoryid"))
    else:
        fresh = fresh.withColumn("employeehistoryid", F.lit(None).cast("bigint"))
    cols = EMPLOYEE_HISTORY_COLUMNS
    return closed.select(*cols).unionByName(kept.select(*cols)).unionByName(fresh.select(*cols))


def version_at(history: DataFrame, facts: DataFrame, at: str) -> DataFrame:
    """Attach to each fact row the version of its entity valid at time ``at``.

    An as-of join as one ordered scan: version starts and fact times are
    numbered together in (entity, time) order, a version sorting before a fact
    at the same instant, and every fact takes the latest version row before it
    (a running maximum), provided that version belongs to the same entity and
    has not ended.  No fact-version pairs are formed and a busy entity is
    spread over many tasks.  ``facts`` should be pre-aggregated to one row per
    (entity, ``at``).  A version that a change from before its start closed was never valid.
    """
    versions = history.where("startdate < enddate").select(
        KEY, F.col("startdate").alias("_t"), F.lit(0).alias("_kind"), F.col("enddate").alias("_end"),
        F.struct("startdate", "enddate", "title", "address").alias("_version"))
    measures = [c for c in facts.columns if c not in (KEY, at)]
    events = facts.select(KEY, F.col(at).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast(versions.schema["_end"].dataType).alias("_end"),
                          F.lit(None).cast(versions.schema["_version"].dataType).alias("_version"),
                          *measures)
    merged = versions.select(KEY, "_t", "_kind", "_end", "_version", *[
        F.lit(None).cast(facts.schema[m].dataType).alias(m) for m in measures
    ]).unionByName(events)
    # Of versions that start together, the one that lasts comes last and is taken.
    merged, block = scans.number_rows(merged, [KEY, "_t", "_kind", "_end"])
    merged = scans.running_max(merged, "_g", block, {"_valid": F.when(
        F.col("_kind") == 0,
        F.struct(F.col("_g").alias("g"), F.col(KEY).alias("k"), F.col("_version").alias("v")))})
    hits = merged.where((F.col("_kind") == 1) & (F.col("_valid.k") == F.col(KEY))
                        & (F.col("_t") < F.col("_valid.v.enddate")))
    return hits.select(KEY, F.col("_t").alias(at), "_valid.v.startdate", "_valid.v.enddate",
                       "_valid.v.title", "_valid.v.address", *measures)
