"""Catalog tables: scans, appends, partitioned appends and replacements.

All tables are Spark data-source Parquet tables in the session catalog, so
the vectorized Parquet reader, predicate pushdown and partition pruning
apply, and no Hive support is needed. Tables live in folders named after them
under their database's location (the cluster's warehouse folder). A table that
is only appended to keeps one folder, which a session whose catalog does not
remember the table can extend; every replacement gets a folder of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CODEC = "zstd"


def quote_name(name: str) -> str:
    """Quote a possibly database-qualified table name for SQL."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` in the session catalog when it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")


def table_location(spark: SparkSession, table: str) -> str:
    """The folder of ``table`` ('database.name' or 'name') under its
    database's location."""
    parts = table.split(".")
    database = parts[0] if len(parts) > 1 else spark.catalog.currentDatabase()
    return spark.catalog.getDatabase(database).locationUri.rstrip("/") + "/" + parts[-1]


def stored_location(spark: SparkSession, table: str) -> str:
    """The folder that the catalog's ``table`` reads now."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)}")
    return described.filter("col_name = 'Location'").first()["data_type"].rstrip("/")


def table_scan(spark: SparkSession, table: str, select_exprs: Sequence[str]) -> DataFrame:
    """Run a caller's select list against a catalog table.

    Each entry is a SQL expression ('title AS movie_title', 'movieId', ...).
    The call changes no session setting.
    """
    return spark.table(table).selectExpr(*select_exprs)


def append_table(df: DataFrame, table: str, partition_by: Sequence[str] | None = None, codec: str = DEFAULT_CODEC) -> None:
    """Append ``df`` to ``table``, matching columns by name, never by position.

    A missing table is created as compressed Parquet, partitioned by
    ``partition_by`` when given (one folder per value, null values in the
    default partition). Appends only add files: other partitions are never
    rewritten. Every call appends again.
    """
    writer = df.write.mode("append").format("parquet").option("compression", codec)
    if not df.sparkSession.catalog.tableExists(table):
        writer = writer.option("path", table_location(df.sparkSession, table))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] | None = None, codec: str = DEFAULT_CODEC) -> None:
    """Make ``df`` the content of ``table``.

    The rows go to a new folder, and the catalog's table is then pointed at
    it: in one step where an unpartitioned table keeps its columns, so that the
    table is there at any moment. ``df`` may read ``table`` itself, readers of the
    former content finish undisturbed, and a failed write changes nothing. Former
    folders stay until an operator removes them.
    """
    spark = df.sparkSession
    folder = f"{table_location(spark, table)}-{uuid.uuid4().hex[:12]}"
    writer = df.write.option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    if not partition_by and spark.catalog.tableExists(table):
        columns = [(c.name, c.dataType, c.isPartition) for c in spark.catalog.listColumns(table)]
        if columns == [(f.name, f.dataType.simpleString(), False) for f in df.schema]:
            spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(table)}")
    if partition_by:
        spark.sql(f"CREATE TABLE {quote_name(table)} USING parquet LOCATION '{folder}'")
        spark.catalog.recoverPartitions(table)
    else:
        spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)
