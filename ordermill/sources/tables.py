"""Input tables and stored layers, by folder or by catalog name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..operators.columns import quote

# The tables an order export feed delivers.
ORDER_TABLES = ("order_rows", "export_batches", "export_files", "status_updates", "sku_catalog")


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    A table stored in fewer splits than the cluster has task slots (one large row
    group, say) is spread over all slots once, so the per-row parsing that follows
    is not left to a single task; a table with enough splits is read as it is.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        df = df.repartition(slots)
    return df


class TableStore:
    """Named Parquet tables under one root folder.

    ``replace`` swaps a table's rows and schema wholesale (overwrite), the way each
    layer is refreshed; ``replace_partitions`` overwrites only the partitions
    present in the new rows; ``append`` adds rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, df: DataFrame, name: str, partition_by=None) -> str:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return name

    def replace_partitions(self, df: DataFrame, name: str, partition_by) -> str:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
        return name

    def append(self, df: DataFrame, name: str, partition_by=None) -> str:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return name

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False


class CatalogTables:
    """Lasting tables of one database, replaced and read by name.

    Each table's files lie in the database's folder under its own name. A session whose
    catalog doesn't know a table that an earlier session stored there (a catalog kept in
    memory forgets it) registers it again on first use.
    """

    def __init__(self, spark: SparkSession, database: str = "default"):
        self.spark = spark
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
        self.root = spark.catalog.getDatabase(quote(database)).locationUri.rstrip("/")

    def name(self, table: str) -> str:
        return f"{quote(self.database)}.{quote(table)}"

    def replace(self, df: DataFrame, table: str) -> str:
        """Create the table or replace its rows and schema; returns its full name."""
        df.write.mode("overwrite").option("path", f"{self.root}/{table}").saveAsTable(self.name(table))
        return self.name(table)

    def exists(self, table: str) -> bool:
        if not self.spark.catalog.tableExists(self.name(table)):
            try:
                self.spark.catalog.createTable(self.name(table), f"{self.root}/{table}", "parquet")
            except AnalysisException:
                return False
        return True

    def read(self, table: str) -> DataFrame:
        self.exists(table)
        return self.spark.table(self.name(table))
