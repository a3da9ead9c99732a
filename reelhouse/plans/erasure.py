"""Erasing users from the raw and warehouse tables.

What is derived from their rows is brought into line group by group: minima and
maxima cannot be subtracted, so the movies and tags that the users touched are
built again from the rows that stay, and all others are kept as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.parse import parse_long
from reelhouse.plans.warehouse import DEFAULT_DATABASE, summary_from_facts, tag_movie_index
from reelhouse.sources.catalog import replace_table


def split_by_users(events: DataFrame, users: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """The rows of the given users, and all others. A row is a user's when its
    userId is integer text (or an integer) for that id; other text and null
    belong to nobody."""
    theirs = F.coalesce(parse_long(F.col("userId").cast("string")).isin(list(users)), F.lit(False))
    return events.filter(theirs), events.filter(~theirs)


def rebuild_groups(stored: DataFrame, key: str, touched: DataFrame, remaining: DataFrame, build) -> DataFrame:
    """``stored``, with the groups whose ``key`` occurs in ``touched`` replaced by
    what ``build`` makes of their ``remaining`` rows. Null is an ordinary key."""
    keys = touched.select(F.col(key).alias("_touched")).distinct()
    same = F.col(key).eqNullSafe(F.col("_touched"))
    return stored.join(keys, same, "left_anti").unionByName(build(remaining.join(keys, same, "left_semi")))


def erase_users(spark: SparkSession, users: Sequence[int], raw_database: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Erase ``users`` from raw ratings and tags, both fact tables, the rating
    summary and the tag index; return the summary as stored.

    Derived tables change first and raw rows last, so a run that stopped halfway
    is finished by running it again. Tables without rows of the users are not
    written. Replaced tables leave their former folders to an operator, who must
    delete them for the rows to be gone from storage too.
    """
    raw = {name: f"{raw_database}.{name}" for name in ("movies", "ratings", "tags")}
    house = {name: f"{database}.{name}" for name in ("fact_ratings", "fact_tags", "movie_rating_summary", "tag_movie_index")}
    gone, stay = split_by_users(spark.table(house["fact_ratings"]), users)
    if not gone.isEmpty():
        summary = spark.table(house["movie_rating_summary"])
        replace_table(rebuild_groups(summary, "movieId", gone, stay, summary_from_facts), house["movie_rating_summary"])
    gone, stay = split_by_users(spark.table(raw["tags"]), users)
    if not gone.isEmpty():
        index = spark.table(house["tag_movie_index"])
        replace_table(rebuild_groups(index, "tag", gone, stay, lambda tags: tag_movie_index(spark.table(raw["movies"]), tags)), house["tag_movie_index"])
    for table in (house["fact_ratings"], house["fact_tags"], raw["ratings"], raw["tags"]):
        gone, stay = split_by_users(spark.table(table), users)
        if not gone.isEmpty():
            parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
            replace_table(stay, table, partition_by=parts or None)
    return spark.table(house["movie_rating_summary"])
