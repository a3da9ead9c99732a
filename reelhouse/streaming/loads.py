"""Incremental loads of newly arrived delivery files into fact tables.

A landing folder is read as a stream of new files with the fixed raw text
schema. Each micro-batch is turned into facts exactly as the batch builders
do and appended to the fact table's folder by Spark's file sink, which
commits every batch in its metadata log together with the checkpoint: a run
stopped at any point resumes with the first file not yet committed, and no
file is loaded twice. A run with no new file appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.plans.warehouse import fact_ratings, fact_tags
from reelhouse.schemas import RAW_RATINGS, RAW_TAGS
from reelhouse.sources.catalog import ensure_database, quote_name, table_location
from reelhouse.sources.csv import NULL_MARKER


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def read_csv_stream(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = None,
                    multi_line: bool = True) -> DataFrame:
    """New CSV files of ``landing_dir`` as a stream of text rows.

    Every file must start with a header naming the schema's columns in order;
    a file whose header differs fails its micro-batch, so it is never loaded
    and nothing after it is committed until it is replaced. With ``multi_line``
    values may hold line breaks, and one task reads a whole file.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("nullValue", NULL_MARKER)
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing_dir)


def _load(spark: SparkSession, facts: DataFrame, table: str, checkpoint_location: str) -> DataFrame:
    database = table.split(".")[0] if "." in table else None
    if database:
        ensure_database(spark, database)
    path = table_location(spark, table)
    query = (
        facts.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = spark.read.parquet(path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(table)} USING parquet LOCATION '{path}'")
    # The table may have been listed before these files came.
    spark.catalog.refreshTable(table)
    return stored


def load_rating_files(spark: SparkSession, landing_dir: str, table: str, checkpoint_location: str,
                      tz: str = "UTC", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append rating facts of rating files not yet loaded; return the fact table."""
    stream = read_csv_stream(spark, landing_dir, RAW_RATINGS, max_files_per_trigger, multi_line=False)
    return _load(spark, fact_ratings(stream, tz=tz), table, checkpoint_location)


def load_tag_files(spark: SparkSession, landing_dir: str, table: str, checkpoint_location: str,
                   tz: str = "UTC", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append tag facts of tag files not yet loaded; return the fact table."""
    stream = read_csv_stream(spark, landing_dir, RAW_TAGS, max_files_per_trigger)
    return _load(spark, fact_tags(stream, tz=tz), table, checkpoint_location)
