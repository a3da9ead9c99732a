"""Data-quality audits and load screening of the raw delivery tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.parse import is_star_rating, non_empty, parse_decimal, parse_int, parse_long
from reelhouse.operators.ratings import catalogue_ids, catalogue_titles, valid_ratings
from reelhouse.operators.relational import duplicate_keys, preview, sorted_key_counts
from reelhouse.operators.schema import cast_columns, drop_header_rows, is_header_row, project_columns
from reelhouse.plans.warehouse import DEFAULT_DATABASE, fact_ratings, movie_rating_summary
from reelhouse.schemas import RAW_RATINGS, SUMMARY_COLUMNS
from reelhouse.sources.catalog import ensure_database, replace_table
from reelhouse.sources.raw import read_raw

# Plausible event times: 1996-01-01 to 2028-01-01 UTC, as epoch seconds.
QUALITY_MIN_TS = 820454400
QUALITY_MAX_TS = 1830297600
# Loadable event times: 1995-01-01 up to the end of 2027-12-31 UTC.
LOAD_MIN_TS = 788918400
LOAD_END_TS = 1830297600


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated integer movie ids absent from the catalogue: rows and first and
    last parsable time. Ratings are reduced per movie before the anti-join."""
    per_movie = (
        ratings.select(parse_int("movieId").alias("movieId"), parse_long("timestamp").alias("ts"))
        .filter(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    return per_movie.join(catalogue_ids(movies), "movieId", "left_anti")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies (integer ids) without any valid rating, with the
    smallest title of each."""
    rated = valid_ratings(ratings).select("movieId").distinct()
    return catalogue_titles(movies).join(rated, "movieId", "left_anti").select("movieId", "title")


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Integer catalogue ids listed more than once: rows, distinct titles and
    distinct genre lists (exact text, nulls not counted)."""
    return (
        movies.select(parse_int("movieId").alias("movieId"), "title", "genres")
        .filter(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("title").alias("n_titles"),
            F.countDistinct("genres").alias("n_genres"),
        )
        .filter(F.col("n_rows") > 1)
    )


def _valid_value(column: str, c: Column) -> Column:
    if column in ("userId", "movieId"):
        return parse_int(c).isNotNull()
    if column == "rating":
        return F.coalesce(is_star_rating(parse_decimal(c)), F.lit(False))
    if column == "timestamp":
        return F.coalesce(parse_long(c).between(QUALITY_MIN_TS, QUALITY_MAX_TS), F.lit(False))
    return F.coalesce(non_empty(c), F.lit(False))


def column_quality(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``df``: rows, nulls and non-null values failing the
    column's expected form. One scan and one global aggregate per table."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in df.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"null__{c}"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & ~_valid_value(c, F.col(c)), 1)).alias(f"invalid__{c}"))
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"null__{c}").alias("n_null"), F.col(f"invalid__{c}").alias("n_invalid"))
            for c in df.columns
        ])
    )
    return wide.select(F.lit(table_name).alias("table_name"), "n_rows", stacked.alias("s")).select(
        "table_name", "s.column_name", "n_rows", "s.n_null", "s.n_invalid"
    )


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Quality rows for every (table, column) of the given raw tables."""
    parts = [column_quality(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def quarantine_reason() -> Column:
    """The first failing load check of a raw rating row, null when loadable:
    'header', 'bad_user', 'bad_movie', 'bad_rating', 'bad_timestamp'."""
    user = parse_int("userId")
    movie = parse_int("movieId")
    rating = parse_decimal("rating")
    ts = parse_long("timestamp")
    return (
        F.when(is_header_row(RAW_RATINGS.fieldNames()), F.lit("header"))
        .when(~F.coalesce(user >= 1, F.lit(False)), F.lit("bad_user"))
        .when(~F.coalesce(movie >= 1, F.lit(False)), F.lit("bad_movie"))
        .when(~F.coalesce(is_star_rating(rating), F.lit(False)), F.lit("bad_rating"))
        .when(~F.coalesce((ts >= LOAD_MIN_TS) & (ts < LOAD_END_TS), F.lit(False)), F.lit("bad_timestamp"))
    )


def screen_ratings(ratings: DataFrame) -> DataFrame:
    """Every raw rating row, text unchanged, with its rejection reason (null
    for a loadable row). A pure projection; no shuffle."""
    return ratings.select(*RAW_RATINGS.fieldNames(), quarantine_reason().alias("reason"))


def late_rating_arrivals(updates: DataFrame, window_start: int = 1782864000) -> DataFrame:
    """Rows of a later delivery whose parsable time lies before the delivery
    window, with whole days of lateness; unparsable times are not late."""
    ts = parse_long("timestamp")
    return (
        updates.select(
            parse_int("userId").alias("userId"),
            parse_int("movieId").alias("movieId"),
            parse_decimal("rating").alias("rating"),
            ts.alias("ts"),
        )
        .filter(F.col("ts") < window_start)
        .withColumn("lateness_days", F.floor((F.lit(window_start) - F.col("ts")) / 86400).cast("bigint"))
    )


def dedupe_rating_replays(*deliveries: DataFrame) -> DataFrame:
    """Distinct raw rows of the union of deliveries (exact text, nulls equal)
    with the number of copies of each."""
    union = reduce(DataFrame.unionAll, [d.select(*RAW_RATINGS.fieldNames()) for d in deliveries])
    return union.groupBy(*RAW_RATINGS.fieldNames()).agg(F.count(F.lit(1)).alias("copies"))


# ---------------------------------------------------------------------------
# Jobs over stored raw tables


def orphan_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_ratings(read_raw(spark, tables_dir, "ratings"), read_raw(spark, tables_dir, "movies"))


def unrated_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unrated_movies(read_raw(spark, tables_dir, "movies"), read_raw(spark, tables_dir, "ratings"))


def duplicate_movie_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_movie_ids(read_raw(spark, tables_dir, "movies"))


def data_quality_report_job(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Compute the quality report of the four raw tables and write it as this
    run's report table; return the stored report."""
    tables = {n: read_raw(spark, tables_dir, n) for n in ("movies", "ratings", "rating_updates", "tags")}
    ensure_database(spark, database)
    table = f"{database}.data_quality_report"
    replace_table(data_quality_report(tables), table)
    return spark.table(table)


def quarantine_bad_ratings_job(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Screen raw ratings: write loadable rows as rating facts and rejected
    rows with their reason to a quarantine table, and return every row with
    its reason. Screening is a projection over the scan, so each output is
    written straight from it rather than from a stored copy of all rows."""
    ensure_database(spark, database)
    screened = screen_ratings(read_raw(spark, tables_dir, "ratings"))
    replace_table(fact_ratings(screened.filter(F.col("reason").isNull()).drop("reason")), f"{database}.fact_ratings_loadable")
    replace_table(screened.filter(F.col("reason").isNotNull()), f"{database}.ratings_quarantine")
    return screened


def late_rating_arrivals_job(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write late rows of the later delivery to a correction table; return it."""
    ensure_database(spark, database)
    table = f"{database}.rating_corrections"
    replace_table(late_rating_arrivals(read_raw(spark, tables_dir, "rating_updates")), table)
    return spark.table(table)


def dedupe_rating_replays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_rating_replays(read_raw(spark, tables_dir, "ratings"), read_raw(spark, tables_dir, "rating_updates"))


def duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(movieId, userId) text pairs rated more than once, with the count."""
    return duplicate_keys(read_raw(spark, tables_dir, "ratings"), ["movieId", "userId"])


def sorted_key_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per (userId, movieId) text pair, ordered by user then movie."""
    return sorted_key_counts(read_raw(spark, tables_dir, "ratings"), ["userId", "movieId"])


def drop_header_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_header_rows(read_raw(spark, tables_dir, "ratings"))


def cast_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = read_raw(spark, tables_dir, "ratings")
    return cast_columns(
        ratings, {"userId": "int", "movieId": "int", "rating": "double", "timestamp": "bigint"}, {"timestamp": "ts"}
    )


def project_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag columns in a movie-first layout: movie_id, user_id, tag."""
    return project_columns(read_raw(spark, tables_dir, "tags"), [("movieId", "movie_id"), ("userId", "user_id"), ("tag", "tag")])


def preview_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the movie rating summary by movieId, nulls first."""
    summary = movie_rating_summary(read_raw(spark, tables_dir, "ratings")).select(*SUMMARY_COLUMNS)
    return preview(summary, ["movieId"], n)
