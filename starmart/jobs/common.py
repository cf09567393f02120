"""What every job needs: its sources, its warehouse folder and a checkpoint folder."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import warehouse
from starmart.schemas import STAGING_SOURCES
from starmart.session import ensure_checkpoint_dir, warehouse_root
from starmart.sources.store import TableStore
from starmart.sources.tables import read_source


class JobContext:
    """Lazy access to the sources of one source folder and the store built from them.

    With ``published=True`` the staging tables, dimensions and sales fact are
    read from the last published warehouse build instead of being derived
    from the sources: build once with ``warehouse_build``, then run any number
    of reports over the written tables.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 published: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root or warehouse_root(spark, source_dir)
        self.published = published
        ensure_checkpoint_dir(spark, f"{self.root}/_checkpoints")
        self.store = TableStore(spark, self.root)

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def staging(self) -> dict[str, DataFrame]:
        if self.published:
            return {name: self.store.read(name) for name in STAGING_SOURCES}
        return warehouse.load_staging(self.spark, self.source_dir)

    @cached_property
    def dims(self) -> warehouse.Dimensions:
        if self.published:
            read = self.store.read
            return warehouse.Dimensions(
                customer=read("dimcustomer"), product=read("dimproduct"), category=read("dimcategory"),
                employee=read("dimemployee"), shipper=read("dimshipper"), supplier=read("dimsupplier"),
                date=read("dimdate"))
        return warehouse.build_dimensions(self.staging)

    @cached_property
    def sales(self) -> DataFrame:
        """Sales fact rows as the reports read them (no surrogate key)."""
        if self.published:
            return self.store.read("factsales").drop("salesid")
        return warehouse.sales_rows(self.staging)

    @cached_property
    def catalog_folder(self) -> str:
        """Where the partitioned tables live, and what must not outlive them, such as their streams' progress.

        A session without a lasting catalog forgets its tables when it ends, so each gets its own folder.
        """
        lasting = self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        return f"{self.root}/catalog" + ("" if lasting else f"-{self.spark.sparkContext.applicationId}")

    def catalog_table(self, name: str) -> str:
        """The full name of a table in the database of this source folder, which is created if need be."""
        database = re.sub(r"\W", "_", f"starmart_{self.root.rpartition('/')[2]}").lower()
        folder = self.catalog_folder.replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
        return f"{database}.{name}"

    def scratch(self, name: str) -> str:
        """A fresh folder for a job's working tables, under the warehouse folder."""
        from starmart.sources.store import new_version
        return f"{self.root}/_work/{name}/{new_version()}"
