"""The live rating feed: typed events with their order of arrival."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.parse import is_star_rating
from reelhouse.operators.running import totals_before
from reelhouse.operators.ratings import valid_ratings
from reelhouse.plans.maintenance import latest_ratings
from reelhouse.plans.warehouse import DEFAULT_DATABASE
from reelhouse.sources.catalog import ensure_database, replace_table
from reelhouse.sources.raw import read_raw

# Epoch seconds of 1995-01-01 and of the last second of 2027 (UTC).
FIRST_TS, LAST_TS = 788918400, 1830297599

OUTCOMES = ("rejected", "resent", "inserted", "updated", "outdated")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "rating_feed.parquet"))


def is_valid_event() -> Column:
    """An event with a user, a movie, a star value and a time from 1995 to 2027."""
    known = F.col("userId").isNotNull() & F.col("movieId").isNotNull()
    return known & F.coalesce(is_star_rating("rating") & F.col("ts").between(FIRST_TS, LAST_TS), F.lit(False))


def ratings_known_at_arrival(feed: DataFrame) -> DataFrame:
    """For each event, how many valid ratings of its movie had arrived before
    it, and their mean (null without any).

    Only ``arrival`` decides what was known. Events of one movie are dealt over
    tasks by ranges of arrival, each starting from the totals of those before,
    so that a movie with a tenth of all events needs no task of its own.
    Events without a movie know nothing: 0 and null.
    """
    star = F.coalesce(is_star_rating("rating"), F.lit(False))
    found = totals_before(
        feed.select("arrival", "movieId", "rating"), ["movieId"], [F.col("arrival").asc()],
        {"n_before": star.cast("long"), "sum_before": F.when(star, F.col("rating")).otherwise(0.0)},
    )
    known = F.col("movieId").isNotNull()
    return found.select(
        "arrival", "movieId", F.when(known, F.col("n_before")).otherwise(0).alias("n_before"),
        F.when(known & (F.col("n_before") > 0), F.col("sum_before") / F.col("n_before")).alias("avg_before"),
    )


RATINGS_KNOWN_AT_ARRIVAL = """
SELECT arrival, movieId, CASE WHEN movieId IS NULL THEN 0 ELSE count(star) OVER earlier END AS n_before,
       CASE WHEN movieId IS NOT NULL THEN avg(star) OVER earlier END AS avg_before
FROM (SELECT *, CASE WHEN rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) THEN rating END AS star FROM rating_feed)
WINDOW earlier AS (PARTITION BY movieId ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def judge_events(feed: DataFrame, current: DataFrame) -> DataFrame:
    """``feed`` with the outcome of loading each event, in order of arrival,
    into the table ``current`` of one rating per user and movie.

    rejected (not valid), resent (equal to an earlier event), inserted (first of
    its pair), updated (newer than the pair's row, or as new with a greater
    rating) or outdated. A pair's row is at any time the greatest by time and
    rating of all before, so one pass in order of arrival finds every outcome.
    """
    same = Window.partitionBy("userId", "movieId", "rating", "ts").orderBy("arrival")
    # Events without a user, movie or star value take no part in the search for
    # equal ones: they are rejected first, however many there are.
    valid = feed.filter(is_valid_event()).withColumn("_resent", F.row_number().over(same) > 1)
    value = F.struct("ts", "rating")
    held = current.select("userId", "movieId", value.alias("_value"))
    held = held.select(F.col("userId").cast("long").alias("userId"), F.col("movieId").cast("long").alias("movieId"), "_value", F.lit(None).cast("long").alias("arrival"))
    before = Window.partitionBy("userId", "movieId").orderBy(F.col("arrival").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    judged = valid.withColumn("_value", value).unionByName(held, allowMissingColumns=True).withColumn("_row", F.max("_value").over(before))
    outcome = (
        F.when(F.col("_resent"), "resent").when(F.col("_row").isNull(), "inserted")
        .when(F.col("_value") > F.col("_row"), "updated").otherwise("outdated")
    )
    judged = judged.filter(F.col("arrival").isNotNull()).select(*feed.columns, outcome.alias("outcome"))
    return judged.unionByName(feed.filter(~is_valid_event()).withColumn("outcome", F.lit("rejected")))


def load_feed(spark: SparkSession, before: DataFrame, feed: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Load all events of ``feed`` so far on top of the ratings ``before`` it.

    Writes the tables ``current_ratings``, ``rejected_events`` and
    ``feed_account``, and returns the account: per delivery its events and how
    many had each outcome. All three follow from the two inputs alone, so loading
    a delivery again, or after a stop, changes nothing.
    """
    ensure_database(spark, database)
    replace_table(feed.filter(~is_valid_event()), f"{database}.rejected_events")
    pairs = before.select("userId", "movieId", "rating", "ts").unionByName(feed.filter(is_valid_event()).select("userId", "movieId", "rating", "ts"))
    replace_table(latest_ratings(pairs), f"{database}.current_ratings")
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    account = judge_events(feed, before).groupBy("delivery").agg(F.count(F.lit(1)).alias("events"), *counts)
    replace_table(account, f"{database}.feed_account")
    return spark.table(f"{database}.feed_account")


def ratings_known_at_arrival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_known_at_arrival(read_feed(spark, tables_dir))


def feed_to_current_ratings_job(spark: SparkSession, tables_dir: str, database: str = "movie_feed") -> DataFrame:
    """Load the live deliveries over the bulk ratings and their updates."""
    before = latest_ratings(valid_ratings(read_raw(spark, tables_dir, "ratings"), read_raw(spark, tables_dir, "rating_updates")))
    return load_feed(spark, before, read_feed(spark, tables_dir), database)
