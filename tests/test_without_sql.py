"""Queries whose result SQL does not state exactly: sketches, sampling,
LSH, label spreading, tf-idf similarity and models, checked against brute
force in Python, against error bounds, or for round trips and sanity."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from reelhouse.operators.ratings import valid_ratings
from reelhouse.plans import analytics, approx, graph
from reelhouse.sources.raw import read_raw

RATINGS = "userId string, movieId string, rating string, timestamp string"


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def valid_rows(spark, sf):
    return [tuple(r) for r in valid_ratings(read_raw(spark, sf, "ratings")).collect()]


def test_approx_distinct_raters_error_bounds(spark, sf, valid_rows):
    exact = defaultdict(set)
    for u, m, _, _ in valid_rows:
        exact[m].add(u)
    got = {r["movieId"]: r["approx_users"] for r in approx.approx_distinct_raters_job(spark, sf).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[m] - len(exact[m])) / len(exact[m]) for m in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_movies_with_few_raters_are_counted_exactly(spark):
    rows = spark.range(0, 40 * 300, 1, 4).selectExpr("string(id) userId", "string(id % 40) movieId", "'4' rating", "'1000' timestamp")
    assert {r["approx_users"] for r in approx.approx_distinct_raters(rows.unionAll(rows)).collect()} == {300}


def test_approx_monthly_active_users_error_bounds(spark, sf):
    valid = [tuple(r) for r in valid_ratings(read_raw(spark, sf, "ratings"), read_raw(spark, sf, "rating_updates")).collect()]
    exact = defaultdict(set)
    import datetime as dt

    for u, _, _, ts in valid:
        if -62135596800 <= ts <= 253402300799:
            d = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts)
            exact[(d.year, d.month)].add(u)
    got = {(r["year"], r["month"]): r["approx_users"] for r in approx.approx_monthly_active_users_job(spark, sf).collect()}
    assert set(got) == set(exact)
    for k, users in exact.items():
        if len(users) < 100:
            assert got[k] == len(users)
        else:
            assert abs(got[k] - len(users)) <= 0.03 * len(users)


def test_approx_rating_quantiles_rank_error(spark, sf, valid_rows):
    per = defaultdict(list)
    for _, m, r, _ in valid_rows:
        per[m].append(r)
    for row in approx.approx_rating_quantiles_job(spark, sf).collect():
        vals = sorted(per[row["movieId"]])
        n = len(vals)
        assert row["n_ratings"] == n
        for q, v in ((0.5, row["median"]), (0.9, row["p90"])):
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol + 1


def test_stratified_sample_bounds_and_reproducible(spark, sf, valid_rows):
    a = approx.stratified_rating_sample_job(spark, sf)
    rows = a.collect()
    assert sorted(rows) == sorted(approx.stratified_rating_sample_job(spark, sf).collect())
    strata = Counter(r for _, _, r, _ in valid_rows)
    got = Counter(r["rating"] for r in rows)
    for star, n in strata.items():
        assert abs(got.get(star, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert set(map(tuple, rows)) <= set(valid_rows)


def _jaccard_pairs(valid_rows, min_raters=20):
    raters = defaultdict(set)
    for u, m, _, _ in valid_rows:
        raters[m].add(u)
    movies = sorted(m for m, s in raters.items() if len(s) >= min_raters)
    out = {}
    for i, a in enumerate(movies):
        for b in movies[i + 1:]:
            inter = len(raters[a] & raters[b])
            if inter:
                out[(a, b)] = inter / len(raters[a] | raters[b])
    return out


def test_components_match_union_find(spark):
    # Made-up ratings: users link movies into three groups; one movie stands alone.
    edges = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (3, 21), (4, 30), (5, 12), (5, 13), (6, 21), (6, 22)]
    df = spark.createDataFrame([(str(u), str(m), "3.5", "1500000000") for u, m in edges] + [("x", "99", "4", "1")], RATINGS)
    got = {r["movieId"]: (r["component"], r["component_movies"]) for r in graph.user_movie_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_user = defaultdict(list)
    for u, m in edges:
        by_user[u].append(m)
    for ms in by_user.values():
        for m in ms[1:]:
            parent[find(m)] = find(ms[0])
    groups = defaultdict(list)
    for _, m in edges:
        groups[find(m)].append(m)
    want = {}
    for ms in groups.values():
        ms = sorted(set(ms))
        for m in ms:
            want[m] = (ms[0], len(ms))
    assert got == want


def _low_rank_ratings(spark, n_users=120, n_movies=60, seed=3):
    """Made-up ratings from two user tastes over two movie kinds, so a
    factor model, neighbours and clusters have a known structure."""
    import random

    rnd = random.Random(seed)
    rows = []
    for u in range(1, n_users + 1):
        taste = u % 2
        for m in range(1, n_movies + 1):
            if rnd.random() < 0.5:
                kind = m % 2
                base = 4.5 if kind == taste else 1.5
                r = min(5.0, max(0.5, round((base + rnd.choice([-0.5, 0, 0.5])) * 2) / 2))
                rows.append((str(u), str(m), f"{r:.1f}", str(1_500_000_000 + rnd.randrange(10_000_000))))
    return spark.createDataFrame(rows, RATINGS)


def test_user_activity_holds_each_rating_once(spark):
    # Made-up ratings: a repeated row, two movies on one day, and a time in milliseconds, which has no date.
    rows = [("1", "7", "4.0", "1500000000"), ("1", "7", "4.0", "1500000000"), ("1", "8", "2.5", "1500000100"),
            ("1", "8", "3.0", "1600000000"), ("2", "7", "5.0", "1500000000000"), ("x", "7", "5.0", "1500000000")]
    found = analytics.user_activity_stats(spark.createDataFrame(rows, RATINGS))
    assert sorted(map(tuple, found.collect())) == [
        (1, 4, 2, 3.375, 1500000000, 1600000000, 2), (2, 1, 1, 5.0, 1500000000000, 1500000000000, 0)]
    # No rating is held several times, once for each thing that is counted.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
