"""Rating analytics over valid rating rows: rankings, per-genre and per-time
statistics, user activity, cohorts, trends and sessions.

Every plan aggregates before it joins: rating rows are first reduced per
movie (or per movie and period) with map-side partial aggregates, so the hot
catalogue entries never gather raw rows in one task, and joins to the genre
table run at movie grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.calendar import in_calendar_range, utc_date, utc_hour
from reelhouse.functions.genres import movie_genre_pairs
from reelhouse.functions.parse import STAR_VALUES, parse_int, parse_long
from reelhouse.functions.titles import title_year
from reelhouse.operators.ratings import catalogue_titles, movie_stats, movie_sums, valid_ratings
from reelhouse.operators.relational import grouped_stats
from reelhouse.operators.schema import parse_ratings
from reelhouse.sources.raw import read_raw


def _rank_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order`` with rank 1..n. Each task
    keeps its own best ``n`` rows before one small final merge."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50, n: int = 100) -> DataFrame:
    """The ``n`` best-rated movies among those with at least ``min_ratings``
    valid ratings, ranked by mean, then count, then id; with the smallest
    catalogue title of each."""
    stats = movie_stats(valid_ratings(ratings)).filter(F.col("n_ratings") >= min_ratings)
    order = [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movieId")]
    top = _rank_top(stats, order, n)
    # Titles are reduced to one per catalogue id (movie grain, a small
    # fraction of the rating volume) and joined to the ranked list, so the
    # ratings are scanned once.
    return (
        top.join(catalogue_titles(movies), "movieId", "left")
        .select("rank", "movieId", "title", "n_ratings", "avg_rating")
        .orderBy("rank")
    )


def weighted_rating_ranking(ratings: DataFrame, m: int = 100) -> DataFrame:
    """Damped mean per rated movie: (v*R + m*C) / (v + m), with C the mean of
    all valid ratings, v the movie's count and R its mean."""
    sums, c = movie_sums(valid_ratings(ratings))
    score = (F.col("rating_sum") + F.lit(m) * c) / (F.col("n_ratings") + F.lit(m))
    return sums.select("movieId", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"), score.alias("score"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre label: ratings, mean rating and number of rated movies. The
    per-movie aggregate is joined to the (movie, genre) pairs, so the join
    runs at movie grain."""
    stats = movie_stats(valid_ratings(ratings))
    joined = stats.join(movie_genre_pairs(movies), "movieId")
    return joined.groupBy("genre").agg(
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
        F.count(F.lit(1)).alias("n_movies"),
    )


def _with_utc_parts(valid: DataFrame) -> DataFrame:
    """Valid rows within calendar range, with their UTC date as ``_t``."""
    return valid.filter(in_calendar_range("ts")).withColumn("_t", utc_date("ts"))


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: ratings, mean rating and distinct raters."""
    v = _with_utc_parts(valid_ratings(ratings))
    return (
        v.groupBy(F.year("_t").alias("year"), F.month("_t").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.countDistinct("userId").alias("n_users"),
        )
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per movie, the count of valid ratings at each star value (r0_5 .. r5_0)."""
    v = valid_ratings(ratings)
    counts = [
        F.count(F.when(F.col("rating") == F.lit(s), F.lit(1))).alias(f"r{int(s)}_{int(s * 10) % 10}")
        for s in STAR_VALUES
    ]
    return v.groupBy("movieId").agg(*counts)


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per user: valid ratings, distinct movies, mean, first and last time,
    and distinct UTC active days.

    Nearly every rating is a user and movie of its own, so grouping before the
    shuffle would only fill memory: rows are dealt by both first. Days are dealt
    and counted on their own, so no task holds a rating once for each count.
    """
    valid = valid_ratings(ratings)
    movies = valid.select("userId", "movieId", "rating", "ts").repartition("userId", "movieId").groupBy("userId", "movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    users = movies.groupBy("userId").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("distinct_movies"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    )
    days = valid.select("userId", utc_date("ts").alias("day")).repartition("userId", "day").distinct().groupBy("userId").agg(F.count("day").alias("active_days"))
    return users.join(days, "userId")


def movies_per_release_year(movies: DataFrame) -> DataFrame:
    """Distinct integer movie ids per release year (null year included); a
    movie whose rows disagree counts under each year."""
    ids = movies.select(parse_int("movieId").alias("movieId"), title_year("title").alias("year"))
    return (
        ids.filter(F.col("movieId").isNotNull())
        .groupBy("year")
        .agg(F.countDistinct("movieId").alias("n_movies"))
    )


def weekday_hour_activity(ratings: DataFrame) -> DataFrame:
    """Valid ratings and mean per UTC day of week (1 Sunday) and hour."""
    v = _with_utc_parts(valid_ratings(ratings))
    return v.groupBy(F.dayofweek("_t").alias("dayOfWeek"), utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def genre_year_cube(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating counts and means by genre and UTC rating year, with subtotals.

    level 0: (genre, year); 1: genre; 2: year; 3: overall. A rating counts
    once under each genre of its movie, and once in the year subtotal and the
    total, whether or not its movie has a genre. Ratings are first reduced
    per (movie, year); genre levels come from that joined to the genre pairs,
    year levels from the unjoined reduction, so the subtotals are never
    multiplied by genres.
    """
    v = valid_ratings(ratings).withColumn("year", F.year(utc_date("ts")))
    per_movie_year = v.groupBy("movieId", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    by_genre = (
        per_movie_year.join(movie_genre_pairs(movies), "movieId")
        .groupingSets([["genre", "year"], ["genre"]], "genre", "year")
        .agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("s"), F.grouping_id().alias("_g"))
        .select("genre", "year", F.when(F.col("_g") == 0, 0).otherwise(1).alias("level"), "n_ratings", "s")
    )
    by_year = (
        per_movie_year.groupingSets([["year"], []], "year")
        .agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("s"), F.grouping_id().alias("_g"))
        .select(
            F.lit(None).cast("string").alias("genre"),
            "year",
            F.when(F.col("_g") == 0, 2).otherwise(3).alias("level"),
            "n_ratings",
            "s",
        )
    )
    return by_genre.unionByName(by_year).select(
        "genre",
        F.col("year").cast("int").alias("year"),
        F.col("level").cast("int").alias("level"),
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
        (F.col("s") / F.col("n_ratings")).alias("avg_rating"),
    )


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, genre): valid ratings, mean, and lift over the user's mean
    of all valid ratings. Ratings are reduced per (user, movie) before the
    join to the genre pairs; adaptive execution splits the partitions of hot
    movies in that join."""
    v = valid_ratings(ratings)
    per_pair = v.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    user_mean = per_pair.groupBy("userId").agg((F.sum("s") / F.sum("n")).alias("user_mean"))
    per_genre = (
        per_pair.join(movie_genre_pairs(movies), "movieId")
        .groupBy("userId", "genre")
        .agg(F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
    )
    return per_genre.join(user_mean, "userId").select(
        "userId", "genre", "n_ratings", "avg_rating", (F.col("avg_rating") - F.col("user_mean")).alias("lift")
    )


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, min_ratings: int = 20, n: int = 10) -> DataFrame:
    """The ``n`` best-rated movies of each genre among movies with at least
    ``min_ratings`` valid ratings; ties by count, then id. The per-genre
    top-n is limited in each task before the shuffle."""
    stats = movie_stats(valid_ratings(ratings)).filter(F.col("n_ratings") >= min_ratings)
    joined = stats.join(movie_genre_pairs(movies), "movieId")
    w = Window.partitionBy("genre").orderBy(F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movieId"))
    return (
        joined.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("genre", "rank", "movieId", "n_ratings", "avg_rating")
    )


def trending_movies(ratings: DataFrame, updates: DataFrame, as_of: int = 1798761600, days: int = 30,
                    min_recent: int = 10, n: int = 50) -> DataFrame:
    """Movies whose valid rating volume grew most in the ``days`` before
    ``as_of``: growth = recent / (previous + 1), for movies with at least
    ``min_recent`` recent ratings; top ``n`` with ties by recent, then id."""
    span = days * 86400
    v = valid_ratings(ratings, updates).filter((F.col("ts") >= as_of - 2 * span) & (F.col("ts") < as_of))
    counts = v.groupBy("movieId").agg(
        F.count(F.when(F.col("ts") >= as_of - span, F.lit(1))).alias("recent"),
        F.count(F.when(F.col("ts") < as_of - span, F.lit(1))).alias("previous"),
    )
    scored = counts.filter(F.col("recent") >= min_recent).withColumn(
        "growth", F.col("recent") / (F.col("previous") + F.lit(1))
    )
    order = [F.desc("growth"), F.desc("recent"), F.asc("movieId")]
    return _rank_top(scored, order, n).select("rank", "movieId", "recent", "previous", "growth").orderBy("rank")


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Users grouped by UTC month of first valid rating, and per later month
    how many of them rated. Rows are first reduced to distinct (user, month),
    which bounds every user to one row per month."""
    v = _with_utc_parts(valid_ratings(ratings))
    user_month = v.select("userId", (F.year("_t") * 12 + F.month("_t") - 1).alias("m")).distinct()
    active = user_month.withColumn("cohort", F.min("m").over(Window.partitionBy("userId")))
    grid = active.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # All users of a cohort are active in its own month, the first of its rows.
    size = F.first("active_users").over(Window.partitionBy("cohort").orderBy("months_since"))
    return grid.withColumn("cohort_size", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "active_users",
        "cohort_size",
    )


def rating_change_history(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Per (user, movie), each valid row with its predecessor in (ts, rating)
    order. Windows are keyed by the pair, so no group is large."""
    v = valid_ratings(ratings, updates)
    w = Window.partitionBy("userId", "movieId").orderBy("ts", "rating")
    return (
        v.select(
            "userId", "movieId",
            F.lag("ts").over(w).alias("prev_ts"),
            F.lag("rating").over(w).alias("prev_rating"),
            F.lag(F.lit(1)).over(w).alias("_has_prev"),
            "ts", "rating",
        )
        .filter(F.col("_has_prev").isNotNull())
        .drop("_has_prev")
    )


def rating_to_tag_lag(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """For (user, movie) pairs both rated (valid rows) and tagged (parsable
    ids and time, non-null tag): first rating time, first tag time and the
    lag between them. Both sides are reduced per pair before the join."""
    first_rating = valid_ratings(ratings).groupBy("userId", "movieId").agg(F.min("ts").alias("first_rating_ts"))
    t = tags.select(
        parse_int("userId").alias("userId"), parse_int("movieId").alias("movieId"),
        parse_long("timestamp").alias("ts"), "tag",
    ).filter(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("ts").isNotNull() & F.col("tag").isNotNull()
    )
    first_tag = t.groupBy("userId", "movieId").agg(F.min("ts").alias("first_tag_ts"))
    return first_rating.join(first_tag, ["userId", "movieId"]).select(
        "userId", "movieId", "first_rating_ts", "first_tag_ts",
        (F.col("first_tag_ts") - F.col("first_rating_ts")).alias("lag_seconds"),
    )


def rating_seconds(*deliveries: DataFrame) -> DataFrame:
    """Rows per (user, second) of the deliveries' rows with a parsable user
    id and time; the input of session splitting."""
    rows = reduce_union(*[parse_ratings(d) for d in deliveries]).filter(
        F.col("userId").isNotNull() & F.col("ts").isNotNull()
    )
    return rows.groupBy("userId", "ts").agg(F.count(F.lit(1)).alias("n"))


def sessions_from_seconds(seconds: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions from rows counted per (user, second): a new session starts at
    a user's first second and wherever the gap to the previous one is at
    least ``gap_seconds``."""
    w = Window.partitionBy("userId").orderBy("ts")
    prev = F.lag("ts").over(w)
    starts = seconds.withColumn("_new", F.when(prev.isNull() | ((F.col("ts") - prev) >= gap_seconds), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("userId", "_session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.sum("n").alias("ratings")
    ).drop("_session")


def user_rating_sessions(ratings: DataFrame, updates: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each user's rating times into sessions separated by at least
    ``gap_seconds`` of silence; per session its first and last time and rows.

    Rows are first counted per (user, second), which bounds a bulk account
    to one row per distinct second before the per-user ordered window.
    """
    return sessions_from_seconds(rating_seconds(ratings, updates), gap_seconds)


def reduce_union(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionAll(f)
    return out


def user_grouped_stats(ratings: DataFrame) -> DataFrame:
    """Per user id (integer-parsed, unparsable ids one null group): mean, sum
    and count of parsable ratings, first and last parsable time."""
    return grouped_stats(
        parse_ratings(ratings), ["userId"], "rating", "ts",
        names=("avg_rating", "total_rating", "n_ratings", "first_ts", "last_ts"),
    )


# ---------------------------------------------------------------------------
# Jobs over stored raw tables


def _r(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_raw(spark, d, name)


def top_rated_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_movies(_r(spark, tables_dir, "ratings"), _r(spark, tables_dir, "movies"))


def weighted_rating_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted_rating_ranking(_r(spark, tables_dir, "ratings"))


def genre_rating_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_rating_stats(_r(spark, tables_dir, "ratings"), _r(spark, tables_dir, "movies"))


def monthly_rating_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_rating_trend(_r(spark, tables_dir, "ratings"))


def rating_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_histogram(_r(spark, tables_dir, "ratings"))


def user_activity_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity_stats(_r(spark, tables_dir, "ratings"))


def movies_per_release_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_per_release_year(_r(spark, tables_dir, "movies"))


def weekday_hour_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_hour_activity(_r(spark, tables_dir, "ratings"))


def genre_year_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_year_cube(_r(spark, tables_dir, "ratings"), _r(spark, tables_dir, "movies"))


def user_genre_affinity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_genre_affinity(_r(spark, tables_dir, "ratings"), _r(spark, tables_dir, "movies"))


def top_movies_per_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_movies_per_genre(_r(spark, tables_dir, "ratings"), _r(spark, tables_dir, "movies"))


def trending_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trending_movies(_r(spark, tables_dir, "ratings"), _r(spark, tables_dir, "rating_updates"))


def user_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_cohort_retention(_r(spark, tables_dir, "ratings"))


def rating_change_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_change_history(_r(spark, tables_dir, "ratings"), _r(spark, tables_dir, "rating_updates"))


def rating_to_tag_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_to_tag_lag(_r(spark, tables_dir, "ratings"), _r(spark, tables_dir, "tags"))


def user_rating_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_rating_sessions(_r(spark, tables_dir, "ratings"), _r(spark, tables_dir, "rating_updates"))


def grouped_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_grouped_stats(_r(spark, tables_dir, "ratings"))
