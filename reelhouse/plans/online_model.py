"""A rating model that is kept current by the live feed, delivery by delivery.

A rating is expected to be the mean of all ratings, plus a bias of its user and
one of its movie, plus the product of the user's taste with the movie's kind, a
few numbers each. With one side fixed, the other is a small least-squares problem
for each user or movie, whose normal equations are plain sums over its ratings.
The sums are kept, so a delivery only adds its own ratings to them. When the feed
has doubled since the last fit over all of it, the next one follows: all fits
together read a few times as many ratings as there are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.components import materialize
from reelhouse.plans.feed import is_valid_event, read_feed
from reelhouse.sources.catalog import append_table, ensure_database, replace_table

TASTES = 4
# Weight of the assumption that biases and tastes are 0, in ratings.
PENALTY = 2.0
GROWTH = 2.0
SWEEPS = 3
SIDES = {"userId": "movieId", "movieId": "userId"}


def fits(deliveries: list[tuple[int, int, float]], growth: float = GROWTH) -> dict[int, tuple[bool, float]]:
    """For each (delivery, its ratings, their sum) in order: whether all ratings
    so far are fitted anew, and the mean that holds from then on."""
    out, n, total, fitted, mean = {}, 0, 0.0, 0, 0.0
    for delivery, ratings, stars in deliveries:
        n, total = n + ratings, total + stars
        anew = n >= growth * fitted
        if anew:
            fitted, mean = n, total / n
        out[delivery] = anew, mean
    return out


def _weights(side: str) -> Column:
    """The stored bias and tastes, or those that a new user or movie starts
    from: no bias, and small tastes that differ from one to the next."""
    start = [(F.pmod(F.xxhash64(side, F.lit(j)), F.lit(2001)) - 1000) / 2000.0 for j in range(TASTES)]
    return F.coalesce("weights", F.array(F.lit(0.0), *start))


def _sums(ratings: DataFrame, model: DataFrame, side: str, mean: float) -> DataFrame:
    """Per user or movie (``side``) the normal equations of ``ratings``."""
    other = SIDES[side]
    known = model.filter(F.col("side") == other).select(F.col("id").alias(other), "weights")
    seen = ratings.join(known, other, "left").select(F.col(side).alias("id"), "rating", _weights(other).alias("w"))
    x = [F.lit(1.0), *(F.col("w")[j] for j in range(1, TASTES + 1))]
    rest = F.col("rating") - mean - F.col("w")[0]
    terms = [a * b for i, a in enumerate(x) for b in x[: i + 1]] + [a * rest for a in x]
    found = seen.groupBy("id").agg(*(F.sum(t).alias(f"s{j}") for j, t in enumerate(terms)))
    return found.select("id", F.array(*(f"s{j}" for j in range(len(terms)))).alias("sums"))


def _solve(sums: DataFrame, side: str) -> DataFrame:
    """Model rows (side, id, sums, weights) from normal equations."""
    size, penalty = TASTES + 1, PENALTY
    low = np.tril_indices(size)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("sums").flatten().to_numpy().reshape(len(batch), -1)
            left = np.zeros((len(batch), size, size))
            left[:, low[0], low[1]] = left[:, low[1], low[0]] = values[:, :-size]
            weights = np.linalg.solve(left + penalty * np.eye(size), values[:, -size:, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([side] * len(batch), pa.string()), *batch.columns, pa.array(list(weights), pa.list_(pa.float64()))],
                names=["side", "id", "sums", "weights"])

    return sums.mapInArrow(solve, "side string, id bigint, sums array<double>, weights array<double>")


def fit_all(ratings: DataFrame, model: DataFrame, mean: float, sweeps: int = SWEEPS) -> DataFrame:
    """Fit users and movies in turn to all ``ratings``, starting from ``model``.
    Each step needs only what the step before found for the other side."""
    for _ in range(sweeps - 1):
        for side in SIDES:
            model = _solve(_sums(ratings, model, side, mean), side)
    users = materialize(_solve(_sums(ratings, model, "userId", mean), "userId"))
    return users.unionByName(_solve(_sums(ratings, users, "movieId", mean), "movieId"))


def add_ratings(ratings: DataFrame, model: DataFrame, mean: float) -> DataFrame:
    """``model`` after new ratings of known and new users and movies. Each side
    learns from what the other was before, so that both take one pass."""

    def learned(side: str) -> DataFrame:
        held = model.filter(F.col("side") == side).select("id", F.col("sums").alias("held"))
        both = _sums(ratings, model, side, mean).join(held, "id", "full")
        total = F.coalesce(F.zip_with("sums", "held", lambda a, b: a + b), "sums", "held")
        return _solve(both.select("id", total.alias("sums")), side)

    return learned("userId").unionByName(learned("movieId"))


def predict(ratings: DataFrame, model: DataFrame, mean: float) -> DataFrame:
    """``ratings`` with the prediction for their user and movie, 0.5 to 5. Of a
    new user or movie nothing is known: it adds nothing to the mean."""
    for side in SIDES:
        ratings = ratings.join(model.filter(F.col("side") == side).select(F.col("id").alias(side), F.col("weights").alias(f"of_{side}")), side, "left")
    of_user, of_movie = F.col("of_userId"), F.col("of_movieId")
    match = sum((of_user[j] * of_movie[j] for j in range(1, TASTES + 1)), F.lit(0.0))
    expected = F.lit(mean) + F.coalesce(of_user[0], F.lit(0.0)) + F.coalesce(of_movie[0], F.lit(0.0)) + F.coalesce(match, F.lit(0.0))
    return ratings.withColumn("prediction", F.greatest(F.least(expected, F.lit(5.0)), F.lit(0.5))).drop("of_userId", "of_movieId")


def learn_feed(spark: SparkSession, feed: DataFrame, database: str) -> DataFrame:
    """Predict, then learn, every delivery of ``feed`` that the model has not
    learned; return (arrival, delivery, prediction) of all predicted so far.

    Tables of ``database``: ``rating_model`` (the model, and the last delivery in
    it), ``model_predictions`` and ``model_errors`` (per delivery its ratings and
    the root mean squared error). ``feed`` holds all deliveries so far, old ones
    included. The model is replaced in one step after a delivery's error is
    written, and predictions count only once their error is, so a run that
    stopped anywhere is continued by the next without learning or counting anything
    twice. Events that are not valid are ignored; the first delivery has no
    predictions.
    """
    ensure_database(spark, database)
    model_table, predictions, errors = (f"{database}.{t}" for t in ("rating_model", "model_predictions", "model_errors"))
    ratings = feed.filter(is_valid_event()).select("arrival", "delivery", "userId", "movieId", "rating")
    # One row a delivery.
    sizes = ratings.groupBy("delivery").agg(F.count(F.lit(1)), F.sum("rating")).orderBy("delivery").collect()
    plan = fits([tuple(row) for row in sizes])
    if not spark.catalog.tableExists(errors):
        replace_table(spark.createDataFrame([], "delivery bigint, run string, ratings bigint, rmse double"), errors)
        replace_table(spark.createDataFrame([], "arrival bigint, delivery bigint, rating double, prediction double, run string"), predictions)
        replace_table(spark.createDataFrame([], "side string, id bigint, sums array<double>, weights array<double>, delivery bigint"), model_table)
    learned = spark.table(model_table).agg(F.max("delivery")).first()[0]
    measured = {row["delivery"] for row in spark.table(errors).select("delivery").collect()}
    for delivery, (anew, mean) in plan.items():
        if learned is not None and delivery <= learned:
            continue
        model = spark.table(model_table).drop("delivery")
        new = ratings.filter(F.col("delivery") == delivery)
        if learned is not None and delivery not in measured:
            run = uuid.uuid4().hex
            found = predict(new, model, plan[learned][1]).select("arrival", "delivery", "rating", "prediction", F.lit(run).alias("run"))
            append_table(found, predictions)
            error = F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))
            append_table(spark.table(predictions).filter(F.col("run") == run).groupBy("delivery", "run").agg(F.count(F.lit(1)).alias("ratings"), error.alias("rmse")), errors)
        model = fit_all(ratings.filter(F.col("delivery") <= delivery), model, mean) if anew else add_ratings(new, model, mean)
        replace_table(model.withColumn("delivery", F.lit(delivery).cast("bigint")), model_table)
        learned = delivery
    return spark.table(predictions).join(spark.table(errors).select("run"), "run").select("arrival", "delivery", "prediction")


def online_rating_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the live feed from its first delivery on, in a model of its own."""
    return learn_feed(spark, read_feed(spark, tables_dir), f"rating_model_{uuid.uuid4().hex[:8]}")
