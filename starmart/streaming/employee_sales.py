"""Sales per employee version, kept current while employee changes and order lines both stream in.

One query reads both streams, so a micro-batch may hold rows of either or both.  Each batch is added to a
log of changes and one of daily sales, and the versions and sales of the employees that it names are then
derived anew from these logs.  A late change thereby moves sales that were counted before, whichever came
first.  The logs are partitioned by batch: a batch that runs again after a failure overwrites its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import net_amount
from starmart.operators import history
from starmart.plans import employee_sales, warehouse
from starmart.schemas import STAGING_ORDER_DETAILS
from starmart.sources.store import TableStore
from starmart.sources.tables import stage
from starmart.streaming.loads import CHANGE_SCHEMA, file_stream, run_to_end

RESULT = "sales_by_employee_version"
_DAILY = T.StructType([
    T.StructField("employeeid", T.LongType()), T.StructField("orderdate", T.TimestampNTZType()),
    T.StructField("n", T.LongType()), T.StructField("amount", T.DecimalType(38, 2))])


class BatchLog:
    """Rows of many micro-batches in one folder, each batch in its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def put(self, batch_id: int, rows: DataFrame) -> None:
        """Add a batch; the same batch put again takes the place of the first."""
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def keys(self, batch_id: int, column: str) -> DataFrame:
        """The values of ``column`` in one batch."""
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())]))
        return rows.parquet(self.path).where(F.col("batch_id") == batch_id).select(column)


def run(spark: SparkSession, changes_path: str, lines_path: str, lines_schema: T.StructType,
        staging: dict[str, DataFrame], employees: DataFrame, store: TableStore, checkpoint: str,
        max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Read both streams to the end and return the written table, which is current after every batch.

    ``staging`` holds the other staged sources as tables and ``employees`` the dimension that versions start from.
    """
    if not store.exists(RESULT):
        orders = warehouse.sales_orders(staging).join(
            staging["staging_orders"].select("orderid", "orderdate"), "orderid")
        placed = orders.where("employeeid is not null and dateid is not null")
        empty = employee_sales.sales_by_version(
            history.initialize(employees, keyed=False).limit(0), spark.createDataFrame([], _DAILY))
        store.publish(list(store.stage_many({
            "orders": placed.select("orderid", "employeeid", "orderdate"),
            "products": staging["staging_products"].select("productid"),
            "employees": employees, RESULT: spark.createDataFrame([], empty.schema)}).values()))
    changes_log = BatchLog(spark, f"{store.root}/changes", CHANGE_SCHEMA)
    sales_log = BatchLog(spark, f"{store.root}/daily_sales", _DAILY)
    initial = history.initialize(store.read("employees"), keyed=False)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.where("change is not null").select("change.*")
        lines = stage(batch.where("line is not null").select("line.*"), STAGING_ORDER_DETAILS)
        sold = (lines.join(store.read("orders"), "orderid").join(store.read("products"), "productid")
                .withColumn("totalamount", net_amount(F.col("qty"), F.col("unitprice"), F.col("discount"))))
        changes_log.put(batch_id, changes)
        sales_log.put(batch_id, employee_sales.daily_sales(sold))

        touched = (changes_log.keys(batch_id, "employeeid").union(sales_log.keys(batch_id, "employeeid"))
                   .distinct().checkpoint())
        all_changes, all_sales = (rows.join(touched, "employeeid", "left_semi") for rows in (changes_log.read(), sales_log.read()))
        versions = history.apply_changes(initial.join(touched, "employeeid", "left_semi"), all_changes, keyed=False)
        daily = all_sales.groupBy("employeeid", "orderdate").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
        kept = store.read(RESULT).join(touched, "employeeid", "left_anti")
        current = employee_sales.sales_by_version(versions, daily)
        store.publish([store.stage(RESULT, kept.select(*current.columns).unionByName(current))])

    line = T.StructType(lines_schema.fields)
    changes = file_stream(spark, changes_path, CHANGE_SCHEMA, max_files_per_trigger).select(
        F.struct(*CHANGE_SCHEMA.names).alias("change"), F.lit(None).cast(line).alias("line"))
    lines = file_stream(spark, lines_path, lines_schema, max_files_per_trigger).select(
        F.lit(None).cast(CHANGE_SCHEMA).alias("change"), F.struct(*line.names).alias("line"))
    run_to_end(changes.union(lines), handle, checkpoint, stop_after_batches)
    return store.read(RESULT)
