"""The catalogue for readers: one clean row per movie, and its past states."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.genres import GENRE_LABELS
from reelhouse.functions.parse import parse_int
from reelhouse.functions.titles import title_year
from reelhouse.operators.ratings import valid_ratings
from reelhouse.plans.maintenance import latest_ratings
from reelhouse.plans.reference_sql import MOVIE_TAG_PROFILE, UPSERT_LATEST_RATINGS
from reelhouse.plans.tags import movie_tag_profile
from reelhouse.plans.warehouse import DEFAULT_DATABASE
from reelhouse.sources.catalog import ensure_database, replace_table
from reelhouse.sources.raw import read_raw


def movie_overview(movies: DataFrame, current_ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per catalogue movie: title, year, genres, current ratings and
    its most used tags.

    Of several titles the greatest that ends in a year counts, else the greatest.
    Genres are those of all rows of the movie. Repeated catalogue rows change
    nothing; ratings and tags are reduced to movies before they are joined.
    """
    labels = F.array(*map(F.lit, GENRE_LABELS))
    named = F.when(F.col("title").isNotNull(), F.struct(title_year("title").isNotNull(), "title"))
    entries = (
        movies.withColumn("movieId", parse_int("movieId")).filter(F.col("movieId").isNotNull())
        .groupBy("movieId").agg(F.max(named)["title"].alias("title"), F.collect_set(F.array_intersect(F.split("genres", r"\|"), labels)).alias("genres"))
        .select("movieId", "title", title_year("title").alias("year"), F.array_sort(F.array_distinct(F.flatten("genres"))).alias("genres"))
    )
    rated = current_ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    tagged = movie_tag_profile(tags).groupBy("movieId").agg(F.array_sort(F.collect_list(F.struct("rank", "tag"))).alias("top"))
    none = F.array().cast("array<string>")
    return entries.join(rated, "movieId", "left").join(tagged, "movieId", "left").select(
        "movieId", "title", "year", "genres", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "avg_rating",
        F.coalesce(F.col("top.tag"), none).alias("top_tags"),
    )


MOVIE_OVERVIEW = rf"""
WITH entry AS (
  SELECT TRY_CAST(trim(movieId) AS INTEGER) AS movieId, title, list_filter(string_split(genres, '|'), lambda g: list_contains(
    ['Action','Adventure','Animation','Children','Comedy','Crime','Documentary','Drama','Fantasy','Film-Noir','Horror','IMAX','Musical','Mystery','Romance',
     'Sci-Fi','Thriller','War','Western'], g)) AS found, regexp_extract(title, '\(([0-9]{{4}})\)\s*$', 1) AS y
  FROM movies WHERE regexp_full_match(trim(movieId), '[+-]?[0-9]+')),
movie AS (SELECT movieId, coalesce(max(title) FILTER (y <> ''), max(title)) AS title,
  list_sort(list_distinct(coalesce(flatten(list(found) FILTER (found IS NOT NULL)), []))) AS genres FROM entry WHERE movieId IS NOT NULL GROUP BY 1),
rated AS (SELECT movieId, count(*) AS n, avg(rating) AS mean FROM ({UPSERT_LATEST_RATINGS}) GROUP BY 1),
tagged AS (SELECT movieId, list(tag ORDER BY rank) AS top FROM ({MOVIE_TAG_PROFILE}) GROUP BY 1)
SELECT movieId, title, TRY_CAST(nullif(regexp_extract(title, '\(([0-9]{{4}})\)\s*$', 1), '') AS INTEGER) AS year, genres,
  coalesce(n, 0) AS n_ratings, mean AS avg_rating, coalesce(top, []) AS top_tags
FROM movie LEFT JOIN rated USING (movieId) LEFT JOIN tagged USING (movieId)
"""


def first_versions(movies: DataFrame) -> DataFrame:
    """The history before any change: version 1 of every catalogue movie, from
    the greatest of its rows by title, then genres (null lowest)."""
    entry = movies.select(parse_int("movieId").cast("long").alias("movieId"), F.struct("title", "genres").alias("entry")).filter(F.col("movieId").isNotNull())
    return entry.groupBy("movieId").agg(F.max("entry").alias("entry")).select(
        "movieId", F.lit(1).alias("version"), "entry.title", "entry.genres", F.lit(0).cast("long").alias("valid_from"), F.lit(None).cast("long").alias("valid_to"))


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """``history`` after the catalogue ``changes``, in their order.

    An upsert that differs from the movie's current version, or finds none,
    starts a version; it or a delete ends the one before. Changes up to a movie's
    last start or end are known already and skipped, and later ones that were
    applied before change nothing again, so any change may come twice.
    """
    known = history.groupBy("movieId").agg(F.max(F.greatest("valid_from", "valid_to")).alias("_known"), F.max("version").alias("_last"))
    entry = F.when(F.col("action") == "upsert", F.struct("title", "genres"))
    fresh = changes.filter(F.col("movieId").isNotNull() & F.col("action").isin("upsert", "delete")).select("movieId", "change", entry.alias("entry"))
    fresh = fresh.join(known, "movieId", "left").filter(F.col("_known").isNull() | (F.col("change") > F.col("_known")))
    # What is current takes part as the event that made it so.
    current = history.filter("valid_to is null").select("movieId", F.col("valid_from").alias("change"), F.struct("title", "genres").alias("entry"), (F.col("version") - 1).alias("_last"))
    order = Window.partitionBy("movieId").orderBy("change")
    events = fresh.drop("_known").withColumn("_now", F.lit(False)).unionByName(current.withColumn("_now", F.lit(True)))
    # An entry is compared as a whole: nulls in it are equal, and no entry differs from any.
    steps = events.withColumn("_before", F.lag("entry").over(order)).filter(~F.col("entry").eqNullSafe(F.col("_before")))
    base = F.coalesce(F.first(F.when(F.col("_now"), F.col("_last")), ignorenulls=True).over(Window.partitionBy("movieId")), F.col("_last"), F.lit(0))
    found = steps.select(
        "movieId", (base + F.count("entry").over(order)).cast("int").alias("version"), "entry.title", "entry.genres", F.col("change").alias("valid_from"),
        F.lead("change").over(order).alias("valid_to"), F.col("entry").isNotNull().alias("_starts"))
    return history.filter("valid_to is not null").unionByName(found.filter("_starts").drop("_starts"))


def movie_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overview with the newest rating of every user from both deliveries."""
    current = latest_ratings(valid_ratings(read_raw(spark, tables_dir, "ratings"), read_raw(spark, tables_dir, "rating_updates")))
    return movie_overview(read_raw(spark, tables_dir, "movies"), current, read_raw(spark, tables_dir, "tags"))


def movie_history_job(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the catalogue's first versions, then apply all delivered changes."""
    ensure_database(spark, database)
    table = f"{database}.movie_history"
    replace_table(first_versions(read_raw(spark, tables_dir, "movies")), table)
    changes = spark.read.parquet(os.path.join(tables_dir, "movie_updates.parquet"))
    replace_table(apply_changes(spark.table(table), changes), table)
    return spark.table(table)
