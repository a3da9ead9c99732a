"""Everything held about given users, for their requests for their data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.parse import parse_long
from reelhouse.plans.erasure import split_by_users
from reelhouse.plans.warehouse import DEFAULT_DATABASE
from reelhouse.sources.catalog import ensure_database, replace_table

EVENT_TABLES = ("ratings", "rating_updates", "rating_feed", "tags", "tag_updates")


def user_data(events: Mapping[str, DataFrame], movies: DataFrame, users: Sequence[int]) -> DataFrame:
    """One row for every row of the users in any event table, invalid and
    repeated ones included: userId, source, movieId, title, content (the rating or
    tag text), ts. Rows are picked out before anything is joined."""

    def theirs(source: str, table: DataFrame) -> DataFrame:
        rows, _ = split_by_users(table, users)
        content = F.col("tag") if "tag" in table.columns else F.col("rating")
        if dict(table.dtypes).get("rating") == "double":
            content = F.format_string("%.1f", content)
        number = {c: parse_long(F.col(c).cast("string")) for c in ("userId", "movieId", "ts" if "ts" in table.columns else "timestamp")}
        user, movie, ts = number.values()
        has_content = F.col("tag" if "tag" in table.columns else "rating").isNotNull()
        return rows.select(user.alias("userId"), F.lit(source).alias("source"), movie.alias("movieId"), F.when(has_content, content).alias("content"), ts.alias("ts"))

    titles = movies.groupBy(parse_long("movieId").alias("movieId")).agg(F.max("title").alias("title"))
    rows = reduce(DataFrame.unionByName, [theirs(source, table) for source, table in events.items()])
    return rows.join(titles, "movieId", "left").select("userId", "source", "movieId", "title", "content", "ts")


USER_DATA_EXPORT = r"""
WITH title AS (SELECT TRY_CAST(trim(movieId) AS BIGINT) AS movieId, max(title) AS title FROM movies WHERE regexp_full_match(trim(movieId), '[+-]?[0-9]+') GROUP BY 1),
held AS (
  SELECT 'ratings' AS source, userId, movieId, rating AS content, "timestamp" AS ts FROM ratings
  UNION ALL SELECT 'rating_updates', userId, movieId, rating, "timestamp" FROM rating_updates
  UNION ALL SELECT 'tags', userId, movieId, tag, "timestamp" FROM tags UNION ALL SELECT 'tag_updates', userId, movieId, tag, "timestamp" FROM tag_updates
  UNION ALL SELECT 'rating_feed', userId::VARCHAR, movieId::VARCHAR, printf('%.1f', rating), ts::VARCHAR FROM rating_feed),
typed AS (SELECT source, content,
  CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS BIGINT) END AS userId,
  CASE WHEN regexp_full_match(trim(movieId), '[+-]?[0-9]+') THEN TRY_CAST(trim(movieId) AS BIGINT) END AS movieId,
  CASE WHEN regexp_full_match(trim(ts), '[+-]?[0-9]+') THEN TRY_CAST(trim(ts) AS BIGINT) END AS ts FROM held)
SELECT userId, source, movieId, title, content, ts FROM typed LEFT JOIN title USING (movieId) WHERE userId = 1
"""


def user_data_export_job(spark: SparkSession, tables_dir: str, users: Sequence[int] = (1,), database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write the users' data as a table with one folder per user; return it."""
    read = {name: spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in (*EVENT_TABLES, "movies")}
    found = user_data({name: read[name] for name in EVENT_TABLES}, read["movies"], users)
    ensure_database(spark, database)
    table = f"{database}.user_data_export"
    replace_table(found, table, partition_by=["userId"])
    return spark.table(table).select(F.col("userId").cast("long").alias("userId"), *found.columns[1:])
