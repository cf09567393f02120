"""An append-only, exactly-once folder sink (used by streams and quarantines).

Structured Streaming may run a micro-batch again after a failure (the batch
id and its input are the same).  ``BatchLedger`` makes such replays harmless
without ever deleting files: every attempt writes to its own folder
``data/batch_id=<n>/attempt=<id>``, and only then records one ledger row
``(batch_id, attempt, rows)``.  Readers take exactly one recorded attempt per
batch, so an attempt that died half-way is never seen and a replayed batch is
counted once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.store import folder_exists

_LEDGER = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType()),
    T.StructField("rows", T.LongType())])


class BatchLedger:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _ledger(self) -> DataFrame:
        return (self.spark.read.schema(_LEDGER).option("recursiveFileLookup", "true")
                .parquet(f"{self.path}/_ledger"))

    def _stored(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [
            T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])

    def create(self) -> "BatchLedger":
        self.spark.createDataFrame([], _LEDGER).write.mode("append").parquet(f"{self.path}/_ledger")
        (self.spark.createDataFrame([], self._stored()).write.mode("append")
         .partitionBy("batch_id", "attempt").parquet(f"{self.path}/data"))
        return self

    def ensure(self) -> "BatchLedger":
        """Create the ledger unless it exists already."""
        if not folder_exists(self.spark, f"{self.path}/data"):  # written last
            self.create()
        return self

    def _chosen(self) -> DataFrame:
        """One recorded attempt per batch (the smallest attempt id), as a DataFrame."""
        return (self._ledger().groupBy("batch_id")
                .agg(F.min_by(F.struct("attempt", "rows"), "attempt").alias("a"))
                .select("batch_id", "a.attempt", "a.rows"))

    def committed(self) -> int:
        """Number of committed batches."""
        return self._chosen().count()

    def rows_before(self, batch_id: int) -> int:
        """Rows written by the committed batches before ``batch_id``."""
        total = self._chosen().where(F.col("batch_id") < batch_id).agg(F.sum("rows")).first()[0]
        return int(total or 0)

    def write(self, batch_id: int, df: DataFrame) -> None:
        attempt = uuid.uuid4().hex
        target = f"{self.path}/data/batch_id={batch_id}/attempt={attempt}"
        df.select(*self.schema.names).write.mode("errorifexists").parquet(target)
        rows = self.spark.read.schema(self.schema).parquet(target).count()
        record = self.spark.createDataFrame([(batch_id, attempt, rows)], _LEDGER)
        record.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.path}/_ledger/batch_id={batch_id}-{attempt}")

    def read(self) -> DataFrame:
        """All committed rows, each batch once.

        The data folder is read with its ``batch_id``/``attempt`` folder
        columns and semi-joined with the chosen attempts, so the ledger never
        passes through the driver however many batches it holds.
        """
        data = self.spark.read.schema(self._stored()).parquet(f"{self.path}/data")
        chosen = self._chosen().select("batch_id", "attempt")
        return data.join(chosen, ["batch_id", "attempt"], "left_semi").select(*self.schema.names)
