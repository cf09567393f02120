"""Session settings and the locations jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings that suit the warehouse jobs: adaptive execution re-plans joins
# (broadcast when a side turns out small, splits skewed partitions) and
# coalesces small shuffle partitions.  Times are read and written without zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "spark.starmart.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "starmart",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_base(spark: SparkSession) -> str:
    """Root under which jobs publish their tables.

    ``spark.starmart.warehouse.dir`` when set, else a ``starmart`` folder in Spark's
    own warehouse directory, which a cluster points at shared storage.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starmart"
    return base.rstrip("/")


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for the tables built from one source folder.

    Builds from different source folders must not overwrite each other, so
    each gets its own folder, named after the source folder.
    """
    src = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    tag = hashlib.md5(src.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(src.rstrip("/")) or "root"
    return f"{warehouse_base(spark)}/{name}-{tag}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only if none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always respected.  ``fallback`` must itself be on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
