"""The warehouse layer: movie dimension, rating and tag facts, the per-movie
rating summary and the tag index, and the jobs that land raw files and build
all five warehouse tables.

Each builder is a pure function from raw DataFrames to a DataFrame; none runs
an action or changes a session setting. The ``*_job`` functions read the raw
tables from a folder, write the warehouse table into a catalog database and
return the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.calendar import calendar_columns
from reelhouse.functions.genres import genre_flag_columns
from reelhouse.functions.parse import parse_decimal, parse_int, parse_long
from reelhouse.functions.titles import title_year
from reelhouse.operators.relational import collect_sorted, duplicate_keys, grouped_stats, join_on_text_id
from reelhouse.sources.catalog import append_table, ensure_database, replace_table
from reelhouse.sources.csv import read_csv
from reelhouse.sources.raw import read_raw
from reelhouse.schemas import RAW_MOVIES, RAW_RATINGS, RAW_TAGS

DEFAULT_DATABASE = "movie_warehouse"


def dim_movies(movies: DataFrame, compat: bool = False) -> DataFrame:
    """Movie dimension: one row per catalogue row (repeats and stray header
    rows included) with id, title, release year and 19 genre flags.

    Default: year from a trailing '(dddd)', flags from exact '|'-tokens.
    ``compat=True`` reproduces the legacy warehouse's values: year from the first
    parentheses, flags by substring of the flag name. One projection over the
    scan; no shuffle.
    """
    flags = genre_flag_columns("genres", compat=compat)
    return movies.select(
        F.col("movieId").alias("id"),
        F.col("title"),
        title_year("title", compat=compat).alias("year"),
        *[c.alias(n) for n, c in flags.items()],
    )


def _event_fact(raw: DataFrame, payload: str, tz: str, compat: bool) -> DataFrame:
    ts = parse_long("timestamp")
    payload_col = parse_decimal("rating") if payload == "rating" else F.col("tag")
    cal = calendar_columns(ts, tz=tz, compat=compat)
    return raw.select(
        parse_int("userId").alias("userId"),
        parse_int("movieId").alias("movieId"),
        payload_col.alias(payload),
        *[c.alias(n) for n, c in cal.items()],
        ts.alias("ts"),
    )


def fact_ratings(ratings: DataFrame, tz: str = "UTC", compat: bool = False) -> DataFrame:
    """Rating fact: one typed row per rating event, nothing filtered, with
    calendar parts of its time shown in ``tz``. Unparsable text becomes null.
    ``compat=True`` gives the legacy layout (text dayOfWeek, 'minitue',
    am_pm from the time misread as milliseconds). No shuffle."""
    return _event_fact(ratings, "rating", tz, compat)


def fact_tags(tags: DataFrame, tz: str = "UTC", compat: bool = False) -> DataFrame:
    """Tag fact: one typed row per tag event, tag text unchanged, with
    calendar parts in ``tz``; ``compat`` as in :func:`fact_ratings`."""
    return _event_fact(tags, "tag", tz, compat)


def movie_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per movie id (integer-parsed, unparsable ids as one null group): mean,
    sum and count of parsable ratings, first and last parsable time over all
    rows. One shuffle on movieId after a map-side partial aggregate, so the
    hot catalogue entries never gather raw rows in one task."""
    typed = ratings.select(
        parse_int("movieId").alias("movieId"),
        parse_decimal("rating").alias("rating"),
        parse_long("timestamp").alias("ts"),
    )
    return grouped_stats(
        typed, ["movieId"], "rating", "ts",
        names=("avg_rating", "total_rating", "no_rating", "first_rated_ts", "last_rated_ts"),
    )


def summary_from_facts(facts: DataFrame) -> DataFrame:
    """The per-movie rating summary computed from rating facts (typed
    movieId, rating and ts), equal to :func:`movie_rating_summary` of the raw
    rows the facts were built from."""
    return grouped_stats(
        facts, ["movieId"], "rating", "ts",
        names=("avg_rating", "total_rating", "no_rating", "first_rated_ts", "last_rated_ts"),
    )


def tag_movie_index(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Inverted index from exact tag text to the titles of the tagged movies:
    inner join on the id text, then per tag the sorted list of titles, one
    entry per joined row. Joined rows are first counted per (tag, title) so
    repeated pairs cross the shuffle once."""
    joined = join_on_text_id(movies.select("movieId", "title"), tags.select("movieId", "tag"))
    return collect_sorted(joined, "tag", "title", "movies")


# ---------------------------------------------------------------------------
# Jobs over stored tables


def _store(spark: SparkSession, df: DataFrame, database: str, name: str) -> DataFrame:
    ensure_database(spark, database)
    table = f"{database}.{name}"
    replace_table(df, table)
    return spark.table(table).select(*df.columns)


def dim_movies_job(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build and store the movie dimension; return the stored table."""
    return _store(spark, dim_movies(read_raw(spark, tables_dir, "movies")), database, "dim_movies")


def dim_movies_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie dimension with the legacy warehouse's values (not stored)."""
    return dim_movies(read_raw(spark, tables_dir, "movies"), compat=True)


def fact_ratings_job(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE, tz: str = "UTC") -> DataFrame:
    """Build and store the rating fact; return the stored table."""
    return _store(spark, fact_ratings(read_raw(spark, tables_dir, "ratings"), tz=tz), database, "fact_ratings")


def fact_ratings_compat_job(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Rating fact in the legacy layout (not stored)."""
    return fact_ratings(read_raw(spark, tables_dir, "ratings"), tz=tz, compat=True)


def fact_tags_job(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE, tz: str = "UTC") -> DataFrame:
    """Build and store the tag fact; return the stored table."""
    return _store(spark, fact_tags(read_raw(spark, tables_dir, "tags"), tz=tz), database, "fact_tags")


def fact_tags_compat_job(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Tag fact in the legacy layout (not stored)."""
    return fact_tags(read_raw(spark, tables_dir, "tags"), tz=tz, compat=True)


def movie_rating_summary_job(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build and store the per-movie rating summary; return the stored table."""
    summary = movie_rating_summary(read_raw(spark, tables_dir, "ratings"))
    return _store(spark, summary, database, "movie_rating_summary")


def tag_movie_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag index over the stored raw tables (not stored)."""
    return tag_movie_index(read_raw(spark, tables_dir, "movies"), read_raw(spark, tables_dir, "tags"))


WAREHOUSE_TABLES = ("dim_movies", "fact_ratings", "fact_tags", "movie_rating_summary", "tag_movie_index")


def build_warehouse(
    spark: SparkSession,
    movies: DataFrame,
    ratings: DataFrame,
    tags: DataFrame,
    database: str = DEFAULT_DATABASE,
    tz: str = "UTC",
) -> DataFrame:
    """Build and write all five warehouse tables, replacing a previous run's
    tables, and return (table_name, row_count) per written table.

    Any failing job raises and fails the run. Row counts are counted from
    the written tables.
    """
    ensure_database(spark, database)
    tables = {n: f"{database}.{n}" for n in WAREHOUSE_TABLES}
    replace_table(dim_movies(movies), tables["dim_movies"])
    replace_table(fact_ratings(ratings, tz=tz), tables["fact_ratings"])
    replace_table(fact_tags(tags, tz=tz), tables["fact_tags"])
    # The stored rating fact holds the parsed id, rating and time of every
    # raw row, so the summary reads three typed columns instead of parsing
    # the raw text a second time.
    replace_table(summary_from_facts(spark.table(tables["fact_ratings"])), tables["movie_rating_summary"])
    replace_table(tag_movie_index(movies, tags), tables["tag_movie_index"])
    rows = [(name, spark.table(tables[name]).count()) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def warehouse_build_job(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Entry point: build all five warehouse tables from the raw tables."""
    return build_warehouse(
        spark,
        read_raw(spark, tables_dir, "movies"),
        read_raw(spark, tables_dir, "ratings"),
        read_raw(spark, tables_dir, "tags"),
        database=database,
    )


RAW_FILE_COLUMNS = {"movies": RAW_MOVIES.fieldNames(), "ratings": RAW_RATINGS.fieldNames(), "tags": RAW_TAGS.fieldNames()}
# Tables whose values hold no line breaks: many tasks can share one file.
SINGLE_LINE = ("ratings",)


def land_raw(spark: SparkSession, files: dict[str, str], database: str) -> DataFrame:
    """Land delivered CSV files as raw catalog tables and audit ratings.

    ``files`` maps 'movies', 'ratings' and 'tags' to a file or folder. Each
    is read with its header, columns bound by name, all values text, and
    appended to the raw table of that name (created if missing; a rerun
    appends again). Returns per table the rows landed in this run and, for
    ratings, the number of distinct (movieId, userId) text pairs occurring
    more than once.
    """
    ensure_database(spark, database)
    rows = []
    for name in ("movies", "ratings", "tags"):
        df = read_csv(spark, files[name], RAW_FILE_COLUMNS[name], multi_line=name not in SINGLE_LINE)
        landed = Observation()
        append_table(df.observe(landed, F.count(F.lit(1)).alias("n")), f"{database}.{name}")
        repeated = duplicate_keys(df, ["movieId", "userId"]).count() if name == "ratings" else None
        rows.append((name, landed.get["n"], repeated))
    return spark.createDataFrame(rows, "table_name string, rows_landed bigint, repeated_pairs bigint")
