"""Walks between movies, links between catalogue records and the model of the
live feed, against plain versions and held-out ratings."""

import os
import re
import uuid
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.plans import online_model, record_links, walks
from reelhouse.plans.feed import is_valid_event, read_feed
from reelhouse.sources.raw import read_raw


def dense_walks(links, seeds, top=10):
    """The same ranking from one linear system over all movies."""
    users, movies = (sorted({x[i] for x in links}) for i in (0, 1))
    a = np.zeros((len(users), len(movies)))
    for u, m in set(links):
        a[users.index(u), movies.index(m)] = 1
    moves = (a / a.sum(axis=1)[:, None]).T @ (a / a.sum(axis=0))
    out = []
    for seed in set(seeds) & set(movies):
        x = np.linalg.solve(np.eye(len(movies)) - 0.85**2 * moves, 0.15 * (np.array(movies) == seed))
        best = sorted((-round(x[i], 12), m) for i, m in enumerate(movies) if m != seed and x[i] > 1e-15)[:top]
        out += [(seed, rank, m, -score) for rank, (score, m) in enumerate(best, 1)]
    return sorted(out)


def assert_same_walks(found, expected):
    found = sorted(map(tuple, found))
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in found], [r[3] for r in expected], atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_walks_equal_a_dense_solution(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    liked = read_feed(spark, tables).filter(is_valid_event() & (F.col("rating") >= 4)).select("userId", "movieId")
    assert_same_walks(walks.movie_walk_ranking_job(spark, tables).collect(), dense_walks([tuple(r) for r in liked.collect()], range(1, 13)))


def test_walks_with_ties_and_parts(spark):
    links = [(1, 1), (1, 3), (1, 2), (2, 1), (2, 2), (2, 3), (2, 3), (7, 8), (7, 9), (6, 5)]
    df = spark.createDataFrame([*links, (None, 1), (1, None)], "userId bigint, movieId bigint")
    assert_same_walks(walks.movie_walk_ranking(df, [1, 5, 8, 44]).collect(), dense_walks(links, [1, 5, 8, 44]))


def test_walks_take_few_rounds_where_movies_mix(spark, monkeypatch):
    # Made-up likes: 80 users with ten of 60 movies each, and a long chain of movies apart from them.
    rnd = np.random.default_rng(5)
    links = [(u, int(m)) for u in range(80) for m in rnd.choice(60, 10, replace=False)]
    chain = [(1000 + k, 1000 + k + i) for k in range(40) for i in (0, 1)]
    rounds, store = [], walks.materialize
    monkeypatch.setattr(walks, "materialize", lambda df: rounds.append(df) or store(df))
    for likes, seeds, most in ((links, [1, 2], 12), (links + chain, [1, 1020], 22)):
        rounds.clear()
        assert_same_walks(walks.movie_walk_ranking(spark.createDataFrame(likes, "userId bigint, movieId bigint"), seeds).collect(), dense_walks(likes, seeds))
        assert len(rounds) <= most


def key(record):
    return tuple((x is not None, x or "") for x in (record[1], record[2], record[0]))


def pairs_of(found):
    return [(tuple(r[:3]), tuple(r[3:6])) for r in found]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_alike_but_for_signs_are_linked(spark, data_dir, folder):
    movies = read_raw(spark, os.path.join(data_dir, folder), "movies")
    found = record_links.catalogue_record_links(movies).collect()
    alike = defaultdict(list)
    for r in {tuple(r) for r in movies.select("movieId", "title", "genres").collect() if r["title"] not in (None, "title")}:
        alike[re.sub(r"[\W_]+", "", r[1].upper().lower()), r[2]].append(r)
    needed = {tuple(sorted((a, b), key=key)) for group in alike.values() for i, a in enumerate(group) for b in group[i + 1 :]}
    links = pairs_of(found)
    assert needed <= set(links) and len(links) == len(set(links))
    for r in found:
        assert key(r[:3]) < key(r[3:6]) and 0.5 < r["probability"] <= 1
        years = [re.search(r"\((\d{4})\)\s*$", r[c]) for c in ("title_a", "title_b")]
        assert None in years or years[0][1] == years[1][1]


def test_links_are_learned_and_ignore_ids(spark):
    """Many films are listed twice, a third of them with one more genre; titles
    that share words within a year are other films. All titles are made up."""
    rows, same = [], set()
    for k in range(60):
        title, genres = f"Wort{k} Berg{k % 7} Tal ({1990 + k % 5})", ("Drama|War", "Comedy", "Crime|Horror")[k % 3]
        twin = (title.upper(), genres + "|Sci-Fi" if k % 9 < 3 else genres)
        rows += [(title, genres), twin]
        same.add(frozenset([(title, genres), twin]))
    rows += [("?!", None), ("...", None), ("", ""), (None, "Drama"), ("title", "genres"), ("Solo", None), ("solo", None)]
    same.add(frozenset([("Solo", None), ("solo", None)]))
    for ids in (range(len(rows)), [5] * len(rows)):
        movies = spark.createDataFrame([(str(i), *r) for i, r in zip(ids, rows, strict=True)], "movieId string, title string, genres string")
        assert {frozenset([a[1:], b[1:]]) for a, b in pairs_of(record_links.catalogue_record_links(movies).collect())} == same


def test_no_records_no_links(spark):
    assert record_links.catalogue_record_links(spark.createDataFrame([], "movieId string, title string, genres string")).count() == 0


def plain_baseline(old, new):
    """Predictions of damped biases of movies and users."""
    mean, movies, users = old["rating"].mean(), defaultdict(list), defaultdict(list)
    for r in old.itertuples():
        movies[r.movieId].append(r.rating - mean)
    b_m = defaultdict(float, {m: sum(v) / (len(v) + 25) for m, v in movies.items()})
    for r in old.itertuples():
        users[r.userId].append(r.rating - mean - b_m[r.movieId])
    b_u = defaultdict(float, {u: sum(v) / (len(v) + 10) for u, v in users.items()})
    return np.clip([mean + b_m[r.movieId] + b_u[r.userId] for r in new.itertuples()], 0.5, 5)


def test_feed_model_beats_biases_and_survives_a_stop(spark, data_dir, monkeypatch):
    feed = read_feed(spark, os.path.join(data_dir, "sf0.01")).withColumn("delivery", F.ceil(F.col("delivery") / 5))
    name = f"model_{uuid.uuid4().hex[:8]}"
    real, calls = online_model.replace_table, []

    def stop_at_third(df, table):
        """Fails when the model after delivery 3 is to be written."""
        calls.append(table)
        if calls.count(f"{name}.rating_model") == 4:
            raise RuntimeError("stopped")
        real(df, table)

    monkeypatch.setattr(online_model, "replace_table", stop_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        online_model.learn_feed(spark, feed, name)
    monkeypatch.setattr(online_model, "replace_table", real)
    found = online_model.learn_feed(spark, feed, name).toPandas()
    assert sorted(r[0] for r in spark.table(f"{name}.model_errors").select("delivery").collect()) == [2, 3, 4, 5, 6]

    ratings = feed.filter(is_valid_event()).toPandas()
    later = ratings[ratings["delivery"] > 1]
    assert sorted(found["arrival"]) == sorted(later["arrival"])
    merged = ratings.merge(found[["arrival", "prediction"]], on="arrival")
    errors = [[], []]
    for d in (4, 5, 6):
        new = merged[merged["delivery"] == d]
        errors[0] += list(new["prediction"] - new["rating"])
        errors[1] += list(plain_baseline(ratings[ratings["delivery"] < d], new) - new["rating"])
    ours, baseline = (np.sqrt(np.mean(np.square(e))) for e in errors)
    assert ours < 0.9 * baseline

    # Other stars in delivery 3 change no prediction up to it.
    changed = feed.filter("delivery <= 3").withColumn("rating", F.when(F.col("delivery") == 3, 5.5 - F.col("rating")).otherwise(F.col("rating")))
    again = online_model.learn_feed(spark, changed, f"{name}_changed").toPandas().merge(found, on="arrival")
    assert len(again) and np.allclose(again["prediction_x"], again["prediction_y"], atol=1e-6)
