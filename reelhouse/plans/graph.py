"""Connected groups of movies linked through the users who rated them.

Every user links their movies to the smallest of them, which turns the
user-movie graph into a much smaller graph of movies with the same components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.components import connected_components
from reelhouse.operators.ratings import valid_ratings
from reelhouse.sources.raw import read_raw


def movie_components(edges: DataFrame) -> DataFrame:
    """Per movie of the (userId, movieId) edges: component (smallest movie id
    reachable through shared users) and component_movies."""
    edges = edges.select("userId", "movieId")
    least = edges.groupBy("userId").agg(F.min("movieId").alias("least"))
    links = edges.join(least, "userId").select("movieId", "least").distinct()
    found = connected_components(links, "movieId", "least")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_movies"))
    return found.join(sizes, "component").select(
        F.col("node").cast("int").alias("movieId"), F.col("component").cast("int").alias("component"), "component_movies"
    )


def user_movie_components(ratings: DataFrame) -> DataFrame:
    """Components of movies linked through users, over valid rating rows."""
    return movie_components(valid_ratings(ratings).select("userId", "movieId"))


def user_movie_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_movie_components(read_raw(spark, tables_dir, "ratings"))
