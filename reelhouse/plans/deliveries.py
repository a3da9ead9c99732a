"""From a folder of delivered CSV files to the raw and warehouse tables.

Every load writes its rows as one new partition of a raw table, and then notes
its files in the table ``loaded_files``. Only noted loads belong to the raw
tables, so a load that stopped halfway leaves nothing behind that counts, and
running again takes up exactly the files that are not noted yet.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.schema import MissingColumnError, bind_schema
from reelhouse.plans.warehouse import DEFAULT_DATABASE, RAW_FILE_COLUMNS, SINGLE_LINE, build_warehouse
from reelhouse.sources.catalog import ensure_database, quote_name, stored_location, table_location
from reelhouse.sources.csv import csv_header, read_csv

LOADED_FILES = "loaded_files"
LOADED_SCHEMA = "table_name string, path string, bytes bigint, load_id string"


def table_of(path: str) -> str:
    """The raw table a file belongs to, by the start of its own name or of its
    folder's: movies.csv, ratings-2.csv, rating_updates/part-0.csv, tags/1.csv."""
    for name in reversed(path.split("/")[-2:]):
        for table in RAW_FILE_COLUMNS:
            if name.lower().startswith(table[:-1]):
                return table
    raise ValueError(f"neither the file nor its folder is named after movies, ratings or tags: {path}")


def _create_raw_tables(spark: SparkSession, database: str) -> None:
    """Tables of the raw layer where the catalog lacks them, with all noted loads."""
    ensure_database(spark, database)

    def create(name: str, columns: str, partitioned: str = "") -> str:
        table = f"{database}.{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({columns}) USING parquet {partitioned} LOCATION '{table_location(spark, table)}'")
        return quote_name(table)

    loads = spark.table(create(LOADED_FILES, LOADED_SCHEMA)).select("table_name", "load_id").distinct().collect()
    for name, columns in RAW_FILE_COLUMNS.items():
        table = create(name, ", ".join(f"`{c}` string" for c in [*columns, "load_id"]), "PARTITIONED BY (load_id)")
        parts = " ".join(f"PARTITION (load_id = '{load.load_id}')" for load in loads if load.table_name == name)
        if parts:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")


def _read_files(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """All files as one frame, each bound by its own header. Files with equal
    headers are read together."""
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        header = csv_header(spark, path)
        try:
            bind_schema(spark.createDataFrame([], ", ".join(f"`{c}` string" for c in header)), RAW_FILE_COLUMNS[table])
        except MissingColumnError as e:
            raise MissingColumnError(f"{path}: {e}") from None
        by_header.setdefault(tuple(header), []).append(path)
    frames = [read_csv(spark, same, RAW_FILE_COLUMNS[table], multi_line=table not in SINGLE_LINE) for same in by_header.values()]
    return reduce(DataFrame.unionByName, frames)


def _note_files(spark: SparkSession, database: str, files: list[tuple]) -> None:
    """Written as one small file, so a load counts as a whole or not at all."""
    spark.createDataFrame(files, LOADED_SCHEMA).coalesce(1).write.insertInto(f"{database}.{LOADED_FILES}")


def load_delivery(spark: SparkSession, folder: str, database: str) -> list[str]:
    """Add the CSV files under ``folder`` that were not loaded before to the raw
    tables of ``database``; return their paths.

    A file is known by its path and size. All headers are checked before any
    row is written: a missing column raises MissingColumnError with its name.
    Spark's driver holds the names of the files, never their rows.
    """
    _create_raw_tables(spark, database)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(folder)
    noted = spark.table(f"{database}.{LOADED_FILES}")
    fresh = files.select("path", F.col("length").alias("bytes")).join(noted, ["path", "bytes"], "left_anti").orderBy("path").collect()
    if not fresh:
        return []
    paths: dict[str, list[str]] = {}
    for f in fresh:
        paths.setdefault(table_of(f.path), []).append(f.path)
    frames = {table: _read_files(spark, table, found) for table, found in paths.items()}
    load_id = f"load-{uuid.uuid4().hex}"
    for table, frame in frames.items():
        frame.write.parquet(f"{stored_location(spark, f'{database}.{table}')}/load_id={load_id}")
    _note_files(spark, database, [(table_of(f.path), f.path, f.bytes, load_id) for f in fresh])
    _create_raw_tables(spark, database)
    return [f.path for f in fresh]


def load_warehouse(spark: SparkSession, folder: str, raw_database: str, database: str = DEFAULT_DATABASE, tz: str = "UTC") -> DataFrame:
    """Load the delivered files, then build the five warehouse tables from all
    that the raw tables hold: layer ('raw' or 'warehouse'), table_name and
    row_count of every table. Running again on the same folder changes nothing."""
    load_delivery(spark, folder, raw_database)
    raw = {name: spark.table(f"{raw_database}.{name}").select(*columns) for name, columns in RAW_FILE_COLUMNS.items()}
    built = build_warehouse(spark, raw["movies"], raw["ratings"], raw["tags"], database=database, tz=tz)
    counts = spark.createDataFrame([(name, frame.count()) for name, frame in raw.items()], "table_name string, row_count bigint")
    return counts.select(F.lit("raw").alias("layer"), "*").unionAll(built.select(F.lit("warehouse").alias("layer"), "*"))
