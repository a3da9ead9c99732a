"""Jobs over the live feed and the catalogue, on clean and on dirty tables,
against SQL or a plain version that takes one row after another."""

import datetime
import itertools
import os
import random
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import duck_views, same_rows
from reelhouse.operators.running import totals_before
from reelhouse.plans import catalogue, export, feed, shifts, tag_variants
from reelhouse.plans.erasure import erase_users
from reelhouse.plans.warehouse import build_warehouse
from reelhouse.schemas import RAW_MOVIES, RAW_RATINGS, RAW_TAGS
from reelhouse.sources.catalog import ensure_database, replace_table
from reelhouse.streaming.resends import FEED_SCHEMA, GROUPS, pass_new_events, without_resends

FOLDERS = ["sf0.001", "odd"]
JOBS = {
    catalogue.movie_overview_job: catalogue.MOVIE_OVERVIEW,
    export.user_data_export_job: export.USER_DATA_EXPORT,
    feed.ratings_known_at_arrival_job: feed.RATINGS_KNOWN_AT_ARRIVAL,
    shifts.rating_shift_points_job: shifts.RATING_SHIFT_POINTS,
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_its_sql(spark, data_dir, job, folder):
    tables = os.path.join(data_dir, folder)
    expected = duck_views(tables).sql(JOBS[job])
    found = job(spark, tables)
    assert found.columns == expected.columns
    assert same_rows(found.collect(), expected.fetchall())


def test_totals_of_a_group_in_many_ranges(spark):
    rows = [(None if k % 7 == 0 else "hot" if k % 3 else f"g{k % 5}", k, k % 4 or None) for k in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(6)
    found = totals_before(df, ["g"], [F.col("k").desc()], {"s": F.col("v"), "n": F.lit(1)})
    sums, expected = defaultdict(lambda: [0, 0]), []
    for g, k, v in sorted(rows, key=lambda r: -r[1]):
        expected.append([g, k, v, *sums[g]])
        sums[g] = [sums[g][0] + (v or 0), sums[g][1] + 1]
    assert same_rows(found.select("g", "k", "v", "s", "n", "s_total", "n_total").collect(), [(*r, *sums[r[0]]) for r in expected])


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_outcomes_equal_loading_one_by_one(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    con, database = duck_views(tables), f"feed_{uuid.uuid4().hex[:8]}"
    found = feed.feed_to_current_ratings_job(spark, tables, database)
    table = {(u, m): (t, r) for u, m, r, t in con.sql(f"SELECT userId, movieId, rating, ts FROM ({catalogue.UPSERT_LATEST_RATINGS})").fetchall()}
    seen, account = set(), defaultdict(Counter)
    for delivery, u, m, r, t in con.sql("SELECT delivery, userId, movieId, rating, ts FROM rating_feed ORDER BY arrival").fetchall():
        valid = None not in (u, m, r, t) and r in {k / 2 for k in range(1, 11)} and 1995 <= (datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=min(t, 10**11))).year <= 2027
        if not valid:
            outcome = "rejected"
        elif (u, m, r, t) in seen:
            outcome = "resent"
        else:
            outcome = "inserted" if (u, m) not in table else "updated" if (t, r) > table[u, m] else "outdated"
        if outcome in ("inserted", "updated"):
            table[u, m] = t, r
        seen.add((u, m, r, t))
        account[delivery][outcome] += 1
    assert same_rows(found.collect(), [(d, c.total(), *(c[o] for o in feed.OUTCOMES)) for d, c in account.items()])
    assert same_rows(spark.table(f"{database}.current_ratings").select("userId", "movieId", "ts", "rating").collect(), [(*k, *v) for k, v in table.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_equals_changes_one_by_one(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    con = duck_views(tables)
    versions = defaultdict(list)
    firsts = defaultdict(list)
    for movie, title, genres in con.sql("SELECT TRY_CAST(trim(movieId) AS INT), title, genres FROM movies WHERE regexp_full_match(trim(movieId), '[+-]?[0-9]+')").fetchall():
        firsts[movie].append((title, genres))
    for movie, rows in firsts.items():
        if movie is not None:
            best = max(rows, key=lambda r: tuple((x is not None, (x or "").encode()) for x in r))
            versions[movie].append([*best, 0, None])
    for change, movie, action, *entry in con.sql("SELECT change, movieId, action, title, genres FROM movie_updates ORDER BY change").fetchall():
        if movie is None or action not in ("upsert", "delete"):
            continue
        current = versions[movie][-1] if versions[movie] and versions[movie][-1][3] is None else None
        if current and (action == "delete" or current[:2] != entry):
            current[3] = change
        if action == "upsert" and (not current or current[3]):
            versions[movie].append([*entry, change, None])
    expected = [(movie, k, *v) for movie, rows in versions.items() for k, v in enumerate(rows, 1)]
    found = catalogue.movie_history_job(spark, tables, f"past_{uuid.uuid4().hex[:8]}")
    assert same_rows(found.collect(), expected)
    changes = spark.read.parquet(f"{tables}/movie_updates.parquet")
    part = catalogue.apply_changes(catalogue.first_versions(spark.read.parquet(f"{tables}/movies.parquet")), changes.filter("delivery < 9"))
    again = catalogue.apply_changes(part, changes.filter("delivery < 9"))
    assert same_rows(catalogue.apply_changes(again, changes).collect(), expected)


def within_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_trailing_raters_against_exact_counts(spark):
    day = 86400
    draw = random.Random(1)
    rows = [(draw.randint(1, 9000), 9000 + int(200 * draw.random() ** 2), k) for k in range(40_000)] + [(5, 9400, 1), (5, 9401, 2), (6, 9401, 3)]
    ratings = spark.createDataFrame([(u, d * day + k % day) for u, d, k in rows], "userId int, ts long")
    users = defaultdict(set)
    for u, d, _ in rows:
        users[d].add(u)
    found = {r.day: r.approx_users for r in shifts.trailing_month_raters(ratings).collect()}
    assert len(found) == 402
    for date, approx in found.items():
        d = (date - datetime.date(1970, 1, 1)).days
        exact = len(set().union(*(users[k] for k in range(d - 29, d + 1))))
        assert approx == exact if exact < 100 else abs(approx - exact) <= 0.03 * exact
    assert shifts.trailing_month_raters(ratings.limit(0)).count() == 0


def test_shifts_are_found_where_they_were_planted(spark):
    rows = [(m, 1000 + k, 4.5 if k < 25 * m else 1.0 + k % 2) for m in (1, 2) for k in range(100)] + [(3, k // 20, 3.0) for k in range(60)] + [(4, 7, 1.0)] * 99
    found = shifts.rating_shift_points(spark.createDataFrame(rows, "movieId int, ts long, rating double")).orderBy("movieId").collect()
    assert [(r.movieId, r.shift_ts, r.n_before, r.gain > 0.8) for r in found] == [(1, 1025, 25, True), (2, 1050, 50, True), (3, 1, 20, False)]
    assert found[2].gain == 0


def test_erased_users_leave_no_trace(spark):
    """Rows of two made-up accounts, written in several ways."""
    movies = spark.createDataFrame([("1", "A (1990)", None), ("2", "B (1991)", None)], RAW_MOVIES)
    ratings = [("1", "1", "4.0", "5"), (" 01", "2", "1.0", "6"), ("2", "1", "3.0", "9"), (None, "1", "2.0", "1"), ("1x", None, "5.0", None), ("1", "x", "5.0", "3"), ("1", "7", "5.0", "3")]
    tags = [("1", "1", "slow", "5"), ("2", "1", "slow", "5"), ("1", "2", "only", "5"), ("1", "1", None, "5"), ("3", "2", None, "5")]
    raw, house = (f"{n}_{uuid.uuid4().hex[:8]}" for n in ("raw", "house"))
    ensure_database(spark, raw)

    def everything(database):
        names = ("dim_movies", "fact_ratings", "fact_tags", "movie_rating_summary", "tag_movie_index")
        return [sorted(map(str, spark.table(f"{database}.{n}").collect())) for n in names]

    for name, rows, schema in (("ratings", ratings, RAW_RATINGS), ("tags", tags, RAW_TAGS)):
        replace_table(spark.createDataFrame(rows, schema), f"{raw}.{name}")
    replace_table(movies, f"{raw}.movies")
    build_warehouse(spark, movies, spark.table(f"{raw}.ratings"), spark.table(f"{raw}.tags"), house)
    before = everything(house)
    erase_users(spark, [99], raw, house)
    assert everything(house) == before
    kept_ratings, kept_tags = [r for r in ratings if r[0] not in ("1", " 01")], [t for t in tags if t[0] != "1"]
    build_warehouse(spark, movies, spark.createDataFrame(kept_ratings, RAW_RATINGS), spark.createDataFrame(kept_tags, RAW_TAGS), f"{house}_anew")
    for _ in range(2):
        erase_users(spark, [1], raw, house)
        assert everything(house) == everything(f"{house}_anew")
        assert same_rows(spark.table(f"{raw}.ratings").collect(), kept_ratings) and same_rows(spark.table(f"{raw}.tags").collect(), kept_tags)


def test_entries_of_tags_do_not_pass_through_one_machine(spark):
    tags = spark.createDataFrame([("long " * 60,), ("long " * 59 + "lonk",)], "tag string")
    found = tag_variants.tag_spelling_variants(tags)
    assert found.count() == 1
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_resends_are_dropped_across_restarts(spark, scratch_dir):
    draw = random.Random(9)
    events = [(1, 2, 4.0, 5), (1, 2, 4.5, 5), (None, 2, None, 2**53 + 1), (None, None, None, None), (7, 1, 0.1, 9)]
    rows, last, expected = [], {}, []
    for arrival in range(200):
        event, delivery = draw.choice(events), arrival // 8 + 1
        if draw.random() < 0.25:
            rows.append((arrival, delivery, *event))
            if delivery - last.get(event, -9) > 4:
                expected.append(rows[-1])
            last[event] = delivery
    for part, (since, until) in enumerate(((1, 7), (8, 8), (9, 25))):
        spark.createDataFrame([r for r in rows if since <= r[1] <= until], FEED_SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/in/{part}")
        for _ in range(1 + part % 2):
            found = pass_new_events(spark, f"{scratch_dir}/in/*/*.parquet", f"feed_{os.path.basename(scratch_dir)[-6:]}.passed", f"{scratch_dir}/checkpoint")
    assert same_rows(found.collect(), expected)


def test_resends_are_remembered_in_groups_not_one_by_one(spark, scratch_dir):
    events = spark.range(5 * GROUPS).selectExpr("id arrival", "1L delivery", "id userId", "2L movieId", "4.0D rating", "5L ts")
    events.write.parquet(f"{scratch_dir}/in")
    stream = without_resends(spark.readStream.schema(FEED_SCHEMA).parquet(f"{scratch_dir}/in"))
    query = stream.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= GROUPS
