"""Movies tied together by the users who liked both: random walks with restarts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.components import materialize
from reelhouse.plans.feed import is_valid_event, read_feed

LIKED = 4.0


def movie_walk_ranking(likes: DataFrame, seeds: Sequence[int], restart: float = 0.15, top: int = 10, accuracy: float = 1e-10) -> DataFrame:
    """For each seed the ``top`` other movies where a random walk from it is most
    often: seed, rank, movieId and score, the share of all steps.

    ``likes`` links users and movies; repeated links count once. Each step goes
    back to the seed with probability ``restart``, and otherwise along any link of
    the movie or user it is at. Seeds without a link give no rows, equal scores
    go by movieId.

    The shares solve a linear system. Steps from movie to movie are symmetric once
    shares are weighed by one over a movie's links, so conjugate gradients solve it.
    They adapt to the links: where movies mix well, a round gains more than a digit.
    A round sums over the links of each user, then of each movie, with partial sums
    before the shuffle. Rounds end when what is left of the system proves every
    score to be within ``accuracy``. All seeds share the rounds, at a few numbers a
    seed and movie: pass some dozens at a time.
    """
    links = materialize(likes.select(F.col("userId").cast("long").alias("userId"), F.col("movieId").cast("long").alias("movieId")).dropna().distinct())
    places = range(len(seeds))
    keep = (1 - restart) ** 2

    def each(make) -> Column:
        return F.array(*(make(i) for i in places))

    start = each(lambda i: F.when(F.col("movieId") == seeds[i], F.lit(restart)).otherwise(0.0))
    score, rest, way, change = (F.col(c) for c in ("score", "rest", "way", "change"))
    state = links.groupBy("movieId").agg(F.count(F.lit(1)).alias("links")).select(
        "movieId", "links", each(lambda i: F.lit(0.0)).alias("score"), start.alias("rest"), start.alias("way"))
    open_seeds = True
    while open_seeds:
        sent = state.select("movieId", each(lambda i: way[i] / F.col("links")).alias("sent"))
        users = links.join(sent, "movieId").groupBy("userId").agg(each(lambda i: F.sum(F.col("sent")[i]) / F.count(F.lit(1))).alias("sent"))
        moved = links.join(users, "userId").groupBy("movieId").agg(each(lambda i: F.sum(F.col("sent")[i])).alias("moved"))
        state = materialize(state.join(moved, "movieId").select("movieId", "links", score, rest, way, each(lambda i: way[i] - keep * F.col("moved")[i]).alias("change")))
        products = [each(lambda i, a=a, b=b: F.sum(a[i] * b[i] / F.col("links"))) for a, b in ((rest, rest), (way, change), (rest, change), (change, change))]
        most, *found = state.agg(F.max("links"), *products).first()
        # No error of a score passes the square root of this times the weighed rest.
        factor = (most or 0) / (1 - keep) ** 2
        steps, turns, open_seeds = [], [], False
        for now, along, across, square in zip(*found, strict=True):
            done = not now or factor * now <= accuracy**2
            step = 0.0 if done else now / along
            # Rounding hides what is smaller: the next round measures it.
            left = 0.0 if done else max(now - 2 * step * across + step**2 * square, 1e-14 * now)
            steps.append(step)
            turns.append(0.0 if done else left / now)
            open_seeds |= factor * left > accuracy**2
        after = state.select("movieId", "links", each(lambda i: score[i] + steps[i] * way[i]).alias("score"), each(lambda i: rest[i] - steps[i] * change[i]).alias("rest"), "way")
        state = after.withColumn("way", each(lambda i: rest[i] + turns[i] * way[i]))
    scores = state.select("movieId", F.posexplode("score").alias("place", "score"))
    scores = scores.select(F.array(*(F.lit(s).cast("long") for s in seeds))[F.col("place")].alias("seed"), "movieId", "score")
    # Movies with the same links differ by rounding only: they are equal here.
    best = Window.partitionBy("seed").orderBy(F.round("score", 12).desc(), "movieId")
    ranked = scores.filter("score > 0 and movieId <> seed").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("seed", "rank", "movieId", "score")


def movie_walk_ranking_job(spark: SparkSession, tables_dir: str, seeds: Sequence[int] = range(1, 13)) -> DataFrame:
    """The movies closest to each of ``seeds`` by the live feed's ratings of four stars or more."""
    liked = read_feed(spark, tables_dir).filter(is_valid_event() & (F.col("rating") >= LIKED))
    return movie_walk_ranking(liked, seeds)
