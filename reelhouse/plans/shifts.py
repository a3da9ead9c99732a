"""Ratings over time: where a movie's ratings shifted, and how many users rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.calendar import utc_day
from reelhouse.operators.components import materialize
from reelhouse.operators.ratings import valid_ratings
from reelhouse.operators.running import totals_before
from reelhouse.plans.feed import FIRST_TS, LAST_TS
from reelhouse.plans.reference_sql import VALID_BOTH_CTE
from reelhouse.sources.raw import read_raw

# Sketches of 2^16 registers: a standard error of 0.4%.
SKETCH_BITS = 16
BLOCK_DAYS = 90


def rating_shift_points(ratings: DataFrame, least: int = 20) -> DataFrame:
    """Per movie, the time that best splits its ratings into two levels, with at
    least ``least`` rows on each side.

    ``ratings`` are valid rows. They are first summed per movie and second; the
    sums up to each second then give every split's gain, so one movie's rows
    may lie in many tasks. Stars count in half steps, as whole numbers: equal
    splits are exactly equal, and the earliest wins.
    """
    half = (F.col("rating") * 2).cast("long")
    seconds = ratings.groupBy("movieId", "ts").agg(F.count(F.lit(1)).alias("n"), F.sum(half).alias("s"), F.sum(half * half).alias("q"))
    sums = totals_before(seconds, ["movieId"], [F.col("ts").asc()], {"n1": F.col("n"), "s1": F.col("s"), "q1": F.col("q")})
    n, s, n1, s1 = (F.col(c).cast("decimal(19,0)") for c in ("n1_total", "s1_total", "n1", "s1"))
    apart = (s1 * n - s * n1).cast("decimal(19,0)")
    # The squares a split removes, times n: whole part and rest, so that no digit is lost.
    square, sides = apart * apart, (n1 * (n - n1)).cast("decimal(19,0)")
    rest = (square % sides).cast("decimal(19,0)")
    splits = sums.filter((F.col("n1") >= least) & (F.col("n1_total") - F.col("n1") >= least))
    splits = splits.withColumns({"whole": (square - rest) / sides, "part": rest / sides})
    best = splits.groupBy("movieId").agg(F.max(F.struct("whole", "part", (-F.col("ts")).alias("t"), "n1", "s1", "n1_total", "s1_total", "q1_total")).alias("b"))
    best = best.select("movieId", "b.*")
    squares = F.col("q1_total") * F.col("n1_total") - F.col("s1_total") * F.col("s1_total")
    after = F.col("n1_total") - F.col("n1")
    return best.select(
        F.col("movieId"), (-F.col("t")).alias("shift_ts"), F.col("n1").alias("n_before"), after.alias("n_after"),
        (F.col("s1") / F.col("n1") / 2).alias("mean_before"), ((F.col("s1_total") - F.col("s1")) / after / 2).alias("mean_after"),
        F.when(squares > 0, F.round((F.col("whole").cast("double") + F.col("part").cast("double")) / squares, 9)).otherwise(0.0).alias("gain"),
    )


RATING_SHIFT_POINTS = f"""
WITH {VALID_BOTH_CTE}, r AS (SELECT movieId, ts, CAST(rating * 2 AS HUGEINT) AS h FROM v WHERE ts BETWEEN {FIRST_TS} AND {LAST_TS}),
t AS (SELECT movieId, ts, count(*) AS c, sum(h) AS h, sum(h * h) AS hh FROM r GROUP BY 1, 2),
w AS (SELECT movieId, ts, sum(c) OVER b AS n1, sum(h) OVER b AS s1, sum(c) OVER m AS n, sum(h) OVER m AS s, sum(hh) OVER m AS q FROM t
  WINDOW m AS (PARTITION BY movieId), b AS (PARTITION BY movieId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
g AS (SELECT *, CAST((s1 * n - s * n1) * (s1 * n - s * n1) AS DOUBLE) / CAST(n1 * (n - n1) AS DOUBLE) AS removed FROM w WHERE n1 >= 20 AND n - n1 >= 20)
SELECT movieId, ts AS shift_ts, CAST(n1 AS BIGINT) AS n_before, CAST(n - n1 AS BIGINT) AS n_after, s1 / n1 / 2 AS mean_before, (s - s1) / (n - n1) / 2 AS mean_after,
  CASE WHEN q * n > s * s THEN round(removed / CAST(q * n - s * s AS DOUBLE), 9) ELSE 0.0 END AS gain
FROM g QUALIFY row_number() OVER (PARTITION BY movieId ORDER BY removed DESC, ts) = 1
"""


def trailing_month_raters(ratings: DataFrame, days: int = 30) -> DataFrame:
    """For every date from the first to the last rating, about how many users
    rated on it or one of the ``days - 1`` dates before.

    The ratings are read once, into one distinct-count sketch per date. Sketches
    merge: spans of 2, 4, 8 ... dates give any longer one, in blocks of dates
    that also hold the dates before them.
    """
    dated = ratings.select("userId", F.unix_date(utc_day(F.col("ts"))).alias("d"))
    daily = materialize(dated.groupBy("d").agg(F.hll_sketch_agg("userId", SKETCH_BITS).alias("users")))
    block = F.floor(F.col("d") / BLOCK_DAYS)
    every = daily.agg(F.min("d").alias("a"), F.max("d").alias("b")).filter("a is not null").select(F.explode(F.sequence("a", "b")).alias("d"))
    rows = every.join(daily, "d", "left").withColumn("block", F.explode(F.array_distinct(F.array(block, F.floor((F.col("d") + days - 1) / BLOCK_DAYS)))))
    order = Window.partitionBy("block").orderBy("d")
    span = 1
    while span < days:
        step = min(span, days - span)
        earlier = F.lag("users", step).over(order)
        rows = rows.withColumn("_earlier", earlier)
        rows = rows.withColumn("users", F.coalesce(F.hll_union("users", "_earlier"), "users", "_earlier")).drop("_earlier")
        span += step
    return rows.filter(F.col("block") == block).select(
        F.date_from_unix_date("d").alias("day"), F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias("approx_users"))


def _dated_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_ratings(read_raw(spark, tables_dir, "ratings"), read_raw(spark, tables_dir, "rating_updates"))
    return valid.filter(F.col("ts").between(FIRST_TS, LAST_TS))


def rating_shift_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_shift_points(_dated_ratings(spark, tables_dir))


def trailing_month_raters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_month_raters(_dated_ratings(spark, tables_dir))
