"""A folder of versioned Parquet tables with all-or-nothing publishing.

Spark's Parquet tables have no transactions: overwriting a path deletes the old
files before the new ones are complete, and a table cannot be overwritten while
it is being read.  The store therefore never overwrites.  Every write goes to a
fresh version folder ``<root>/<table>/<version>``, and readers see the version
named by the newest manifest in ``<root>/_manifest``.  One manifest can name
several tables, so a job that builds many tables publishes them together; a job
that fails before publishing leaves the earlier versions readable.

Manifests are written and read with Spark itself, so the root may live on any
file system Spark can write to (HDFS, object stores, a shared mount).  The
store assumes one writer per root at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("partition_by", T.StringType()),
])


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Is there such a folder?  Storage errors are raised, not taken for "no"."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def new_version() -> str:
    """A version id that sorts in creation order."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _paths(path: str) -> list[str]:
    """A version's folders: one path, or a JSON list of them after appends."""
    return json.loads(path) if path.startswith("[") else [path]


@dataclass(frozen=True)
class StagedTable:
    """Data written to a version folder but not yet visible to readers."""

    table: str
    path: str
    version: str
    schema: str
    partition_by: tuple[str, ...] = ()


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- writing -------------------------------------------------------------

    def stage(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = (),
              version: str | None = None) -> StagedTable:
        """Write ``df`` to a new version folder of ``table`` without publishing it."""
        version = version or new_version()
        path = f"{self.root}/{table}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return StagedTable(table, path, version, df.schema.json(), tuple(partition_by))

    def stage_many(self, frames: dict[str, DataFrame]) -> dict[str, StagedTable]:
        """Stage several tables at once.

        Each write is its own Spark job; submitting them from parallel threads
        lets the scheduler run small writes side by side instead of one after
        another.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(frames)))) as pool:
            futures = {name: pool.submit(self.stage, name, df) for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def publish(self, staged: list[StagedTable]) -> str:
        """Make all ``staged`` versions visible at once, by writing one manifest."""
        version = new_version()
        rows = [(s.table, s.path, version, s.schema, json.dumps(list(s.partition_by)))
                for s in staged]
        (self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_manifest/{version}"))
        self._published = {**getattr(self, "_published", {}),
                           **{s.table: replace(s, version=version) for s in staged}}
        return version

    def current(self, table: str) -> StagedTable:
        """The published files of ``table``; tables that were published together have one ``version``."""
        mine = getattr(self, "_published", {}).get(table)
        if mine is not None:
            return mine
        path, schema, partition_by = self._current()[table]
        return StagedTable(table, path, self._versions[table], schema, tuple(json.loads(partition_by or "[]")))

    def create_table(self, table: str, schema: T.StructType) -> DataFrame:
        """Create ``table`` empty with ``schema``; an existing table is left as it is."""
        if not self.exists(table):
            self.write(table, self.spark.createDataFrame([], schema))
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add rows to ``table`` without rewriting it.

        The new rows go to a new folder, and the new version of the table is
        the old version's folders plus that one; the columns are matched by
        name and cast to the table's types.
        """
        current = self._current_entry(table)
        old_paths, schema_json = current
        struct = T.StructType.fromJson(json.loads(schema_json))
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])
        added = self.stage(table, rows)
        merged = StagedTable(table, json.dumps(old_paths + [added.path]), added.version, schema_json)
        self.publish([merged])
        return self.read(table)

    def _current_entry(self, table: str) -> tuple[list[str], str]:
        mine = getattr(self, "_published", {}).get(table)
        if mine is not None:
            return _paths(mine.path), mine.schema
        path, schema, _ = self._current()[table]
        return _paths(path), schema

    def write(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write and publish one table, returning it as read back."""
        staged = self.stage(table, df, partition_by)
        self.publish([staged])
        return self.read_staged(staged)

    # -- reading -------------------------------------------------------------

    def _current(self) -> dict[str, tuple[str, str, str]]:
        """Newest published version of every table (read once per store object).

        Versions this object publishes later are tracked separately and take
        precedence, so the cached listing never hides this writer's own
        changes; the store assumes a single writer per root.
        """
        cached = getattr(self, "_listing", None)
        if cached is not None:
            return cached
        manifest = (self.spark.read.schema(_MANIFEST_SCHEMA)
                    .option("recursiveFileLookup", "true")
                    .json(f"{self.root}/_manifest"))
        latest = (manifest.groupBy("table")
                  .agg(F.max_by(F.struct("path", "schema", "partition_by", "version"), "version").alias("v"))
                  .select("table", "v.*"))
        # One row per table name: bounded by the number of tables in the store.
        rows = latest.collect()
        self._versions = {r["table"]: r["version"] for r in rows}
        self._listing = {r["table"]: (r["path"], r["schema"], r["partition_by"]) for r in rows}
        return self._listing

    def tables(self) -> list[str]:
        # Only a missing manifest means that there are no tables; a failed read stops the job.
        listed = set(self._current()) if folder_exists(self.spark, f"{self.root}/_manifest") else set()
        return sorted(listed | set(getattr(self, "_published", {})))

    def exists(self, table: str) -> bool:
        return table in getattr(self, "_published", {}) or table in self.tables()

    def read(self, table: str) -> DataFrame:
        mine = getattr(self, "_published", {}).get(table)
        if mine is not None:
            # Published by this store object: its manifest is the newest (one writer per root).
            return self.read_staged(mine)
        current = self._current()
        if table not in current:
            raise KeyError(f"table {table!r} is not published under {self.root}")
        path, schema, partition_by = current[table]
        struct = T.StructType.fromJson(json.loads(schema))
        reader = self.spark.read.schema(struct)
        if json.loads(partition_by or "[]"):
            reader = reader.option("basePath", path)
        return reader.parquet(*_paths(path)).select(*struct.names)

    def read_staged(self, staged: StagedTable) -> DataFrame:
        """Read a written but unpublished version, for checks before publishing."""
        struct = T.StructType.fromJson(json.loads(staged.schema))
        reader = self.spark.read.schema(struct)
        if staged.partition_by:
            reader = reader.option("basePath", staged.path)
        return reader.parquet(*_paths(staged.path)).select(*struct.names)
