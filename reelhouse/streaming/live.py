"""Tables kept current while deliveries stream in.

Aggregates with few keys (summary, tag index) run as stateful streaming
aggregations whose state lives in the checkpoint folder, so a restart resumes
where it stopped. Their tables are rewritten from the complete aggregate after
each micro-batch, which makes a replayed batch harmless. Results with nearly as
many keys as rows (daily counts, replay counts, sessions) would keep all of them
in the executors' memory; there the stream only stores the new rows, exactly
once, and each run rebuilds the table from all stored rows.
The hourly counts use an event-time watermark and append each hour window
once it closes; events later than the watermark are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions.calendar import utc_day
from reelhouse.functions.parse import MAX_EPOCH_S, MIN_EPOCH_S, parse_decimal, parse_int, parse_long
from reelhouse.operators.relational import lists_from_counts
from reelhouse.plans.analytics import rating_seconds, sessions_from_seconds
from reelhouse.plans.quality import dedupe_rating_replays
from reelhouse.plans.warehouse import movie_rating_summary
from reelhouse.schemas import RAW_RATINGS, RAW_TAGS
from reelhouse.sources.catalog import ensure_database, replace_table, table_location


def read_parquet_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``landing_dir`` as a stream, oldest first. Without
    a limit one run takes all waiting files together, so a table that is kept
    whole is written once a run and not once a file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _maintain(spark: SparkSession, result: DataFrame, table: str, checkpoint_location: str,
              finish=None) -> DataFrame:
    if "." in table:
        ensure_database(spark, table.split(".")[0])

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        replace_table(finish(batch) if finish else batch, table)

    query = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Batches were written through the stream's own session; drop this
    # session's cached file listing of the table before reading it.
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _maintain_from_rows(spark: SparkSession, landing_dir: str, table: str, checkpoint_location: str,
                        result: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store the rating rows that arrived since the last run beside the
    checkpoint, then make ``result`` of all rows so far the table. A run that
    stopped anywhere is completed by the next."""
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    rows = f"{checkpoint_location.rstrip('/')}/rows"
    query = (
        read_parquet_stream(spark, landing_dir, RAW_RATINGS).writeStream.format("parquet").option("path", rows)
        .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    replace_table(result(spark.read.schema(RAW_RATINGS).parquet(rows)), table)
    return spark.table(table)


def maintain_rating_summary(spark: SparkSession, landing_dir: str, table: str, checkpoint_location: str) -> DataFrame:
    """Keep the per-movie rating summary of all streamed rating rows current."""
    stream = read_parquet_stream(spark, landing_dir, RAW_RATINGS)
    return _maintain(spark, movie_rating_summary(stream), table, checkpoint_location)


def daily_movie_counts(ratings: DataFrame) -> DataFrame:
    """Per (movie, UTC day): rows and mean parsable rating. Rows need a
    parsable movie id and time; late rows count toward their own day."""
    typed = ratings.select(
        parse_int("movieId").alias("movieId"),
        parse_decimal("rating").alias("rating"),
        utc_day(parse_long("timestamp")).alias("day"),
    ).filter(F.col("movieId").isNotNull() & F.col("day").isNotNull())
    return typed.groupBy("movieId", "day").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")
    )


def maintain_daily_movie_counts(spark: SparkSession, landing_dir: str, table: str, checkpoint_location: str) -> DataFrame:
    """Keep per-movie daily rating counts of the stream current, late events
    included (a day's count stays open)."""
    return _maintain_from_rows(spark, landing_dir, table, checkpoint_location, daily_movie_counts)


def maintain_tag_index(spark: SparkSession, landing_dir: str, movies: DataFrame, table: str,
                       checkpoint_location: str) -> DataFrame:
    """Keep the exact-text tag index current as tag rows stream in: each
    streamed tag row joins the static catalogue rows of equal id text; the
    state holds one count per (tag, title), from which each batch rebuilds
    the sorted title lists."""
    stream = read_parquet_stream(spark, landing_dir, RAW_TAGS)
    joined = stream.select("movieId", "tag").join(movies.select("movieId", "title"), "movieId")
    counts = joined.groupBy("tag", "title").agg(F.count(F.lit(1)).alias("n"))
    return _maintain(
        spark, counts, table, checkpoint_location,
        finish=lambda b: lists_from_counts(b, "tag", "title", "n", "movies"),
    )


def maintain_replay_counts(spark: SparkSession, landing_dir: str, table: str, checkpoint_location: str) -> DataFrame:
    """Keep the distinct raw rating rows of all streamed deliveries with
    their number of copies; equal to the batch de-duplication of the same
    rows."""
    return _maintain_from_rows(spark, landing_dir, table, checkpoint_location, dedupe_rating_replays)


def maintain_rating_sessions(spark: SparkSession, landing_dir: str, table: str, checkpoint_location: str,
                             gap_seconds: int = 1800) -> DataFrame:
    """Keep each user's rating sessions current: each run rebuilds them from
    every streamed row, so late rows land in the right session."""
    return _maintain_from_rows(
        spark, landing_dir, table, checkpoint_location,
        lambda rows: sessions_from_seconds(rating_seconds(rows), gap_seconds),
    )


def hourly_counts_with_watermark(ratings: DataFrame, delay: str = "1 day") -> DataFrame:
    """Hourly rating counts per movie of a stream with an event-time
    watermark of ``delay``; events older than the watermark are dropped and
    each window is emitted once, when it closes."""
    ts = parse_long("timestamp")
    typed = ratings.select(parse_int("movieId").alias("movieId"), ts.alias("ts")).filter(
        F.col("movieId").isNotNull() & F.col("ts").between(MIN_EPOCH_S, MAX_EPOCH_S)
    ).withColumn("event_time", F.timestamp_seconds("ts"))
    counts = (
        typed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"), "movieId")
        .agg(F.count(F.lit(1)).alias("ratings"))
    )
    return counts.select(
        "movieId",
        F.unix_seconds(F.col("window.start")).alias("window_start"),
        F.unix_seconds(F.col("window.end")).alias("window_end"),
        "ratings",
    )


def maintain_hourly_counts(spark: SparkSession, landing_dir: str, table: str, checkpoint_location: str,
                           delay: str = "1 day") -> DataFrame:
    """Append closed hourly windows to the table folder with the exactly-once
    file sink; return the rows written so far."""
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    path = table_location(spark, table)
    # File by file: the watermark follows the order in which files came.
    stream = read_parquet_stream(spark, landing_dir, RAW_RATINGS, max_files_per_trigger=1)
    query = (
        hourly_counts_with_watermark(stream, delay).writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(path)
