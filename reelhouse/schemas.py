"""Table contracts of the raw and warehouse layers."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType


def text_schema(*names: str) -> StructType:
    """An all-text schema with nullable string columns, in the given order."""
    return StructType([StructField(n, StringType(), True) for n in names])


# Raw delivery files: every column is text, named by the file header.
RAW_MOVIES = text_schema("movieId", "title", "genres")
RAW_RATINGS = text_schema("userId", "movieId", "rating", "timestamp")
RAW_TAGS = text_schema("userId", "movieId", "tag", "timestamp")

RAW_SCHEMAS = {"movies": RAW_MOVIES, "ratings": RAW_RATINGS, "rating_updates": RAW_RATINGS, "tags": RAW_TAGS}

SUMMARY_COLUMNS = ["movieId", "avg_rating", "total_rating", "no_rating", "first_rated_ts", "last_rated_ts"]
