"""Approximate statistics and sampling over valid rating rows.

Sketches are mergeable aggregate buffers: each task builds its own sketch
per group and only sketches cross the shuffle, so a hot movie or month costs
one bounded buffer per task, never its raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.calendar import in_calendar_range, utc_date
from reelhouse.operators.ratings import valid_ratings
from reelhouse.sources.raw import read_raw


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per movie, a HyperLogLog sketch estimate of its distinct raters with a
    relative standard deviation of at most ``rsd``. A sketch is as small as its
    movie until it fills, so a task can meet millions of movies; small movies are
    counted exactly."""
    lg_k = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    sketches = valid_ratings(ratings).groupBy("movieId").agg(F.hll_sketch_agg("userId", lg_k).alias("_sk"))
    return sketches.select("movieId", F.hll_sketch_estimate("_sk").cast("bigint").alias("approx_users"))


def approx_monthly_active_users(*deliveries: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC calendar month, a HyperLogLog sketch estimate of distinct
    raters over all deliveries. With ``lg_k`` = 14 the relative error is
    about 0.8%, and small months are counted exactly (the sketch keeps
    individual hashes until it fills)."""
    v = valid_ratings(*deliveries).filter(in_calendar_range("ts")).withColumn("_t", utc_date("ts"))
    return (
        v.groupBy(F.year("_t").alias("year"), F.month("_t").alias("month"))
        .agg(F.hll_sketch_agg("userId", lg_k).alias("_sk"))
        .select("year", "month", F.hll_sketch_estimate("_sk").cast("bigint").alias("approx_users"))
    )


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per movie: exact count and approximate median and 90th percentile of
    valid ratings; the rank error is at most n / ``accuracy``."""
    return valid_ratings(ratings).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("_q"),
    ).select("movieId", "n_ratings", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))


def stratified_rating_sample(ratings: DataFrame, fraction: float = 0.01, seed: int = 42, row: Column | None = None) -> DataFrame:
    """A sample of valid rating rows: each is drawn with probability
    ``fraction``, and so within each star value too.

    A hash of ``row`` and the seed decides, so the same seed and input give the
    same rows however the input is split into tasks. ``row`` tells rows apart;
    without it the row's values do, and equal rows are drawn together. No shuffle.
    """
    row = F.xxhash64(*ratings.columns) if row is None else row
    return valid_ratings(ratings.filter(F.pmod(F.xxhash64(row, F.lit(seed)), F.lit(1_000_000)) < round(fraction * 1_000_000)))


def approx_distinct_raters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters(read_raw(spark, tables_dir, "ratings"))


def approx_monthly_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_monthly_active_users(read_raw(spark, tables_dir, "ratings"), read_raw(spark, tables_dir, "rating_updates"))


def approx_rating_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rating_quantiles(read_raw(spark, tables_dir, "ratings"))


def stratified_rating_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return stratified_rating_sample(read_raw(spark, tables_dir, "ratings"), row=place)
