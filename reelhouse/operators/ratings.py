"""Shared views of the raw rating and catalogue tables.

Analytics work on *valid* rating rows: user and movie ids are integer text,
the timestamp is integer text (epoch seconds) and the rating is a star value
from 0.5 to 5.0 in half steps. Other rows are left out; repeated rows count
each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parse import is_star_rating, parse_int
from reelhouse.operators.schema import parse_ratings


def valid_ratings(*raw: DataFrame) -> DataFrame:
    """Typed valid rating rows (userId int, movieId int, rating double, ts
    bigint) of one or more raw rating tables, repeats kept."""
    typed = [parse_ratings(r) for r in raw]
    union = reduce(DataFrame.unionAll, typed)
    return union.filter(
        F.col("userId").isNotNull()
        & F.col("movieId").isNotNull()
        & F.col("ts").isNotNull()
        & is_star_rating("rating")
    )


def catalogue_ids(movies: DataFrame) -> DataFrame:
    """Distinct integer movie ids of the catalogue; unparsable ids ignored."""
    return movies.select(parse_int("movieId").alias("movieId")).filter(F.col("movieId").isNotNull()).distinct()


def catalogue_titles(movies: DataFrame) -> DataFrame:
    """Per integer movie id, the smallest title by code point (null if the id
    has no non-null title). The minimum is taken over the id's distinct
    titles, a hash-based aggregate, where a plain string min would sort."""
    return (
        movies.select(parse_int("movieId").alias("movieId"), "title")
        .filter(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.array_min(F.collect_set("title")).alias("title"))
    )


def movie_stats(valid: DataFrame) -> DataFrame:
    """Per movie: n_ratings, rating_sum and avg_rating of valid rows."""
    return valid.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("avg_rating"),
    )


def movie_sums(valid: DataFrame) -> tuple[DataFrame, Column]:
    """Per movie n_ratings and rating_sum, and the global mean taken from
    these sums, so that both come from one pass over the ratings."""
    sums = movie_stats(valid).select("movieId", "n_ratings", "rating_sum")
    return sums, sums.agg(F.sum("rating_sum") / F.sum("n_ratings")).scalar()
