"""Incremental loads and maintained tables across restarts, and the
physical plans of the main jobs."""

import os
import time
import uuid

import pytest

from reelhouse.plans import analytics
from reelhouse.plans.warehouse import dim_movies, fact_ratings, fact_tags, movie_rating_summary, tag_movie_index
from reelhouse.sources.csv import write_csv
from reelhouse.streaming import live, loads

RATINGS = "userId string, movieId string, rating string, timestamp string"
TAGS = "userId string, movieId string, tag string, timestamp string"


def _ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS)


def test_incremental_rating_load_resumes_without_loss_or_doubles(spark, scratch_dir):
    landing, cp = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "cp")
    pattern = os.path.join(landing, "*", "*.csv")
    table = f"reel_test.fact_inc_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS reel_test")
    first = _ratings(spark, [("1", "1", "4", "1500000000"), ("1", "1", "4", "1500000000"), ("userId", "movieId", "rating", "timestamp")])
    second = _ratings(spark, [(" 2", "007", "n/a", "x"), (None, "3", "3.5", "1600000000")])
    write_csv(first, os.path.join(landing, "a"))
    loads.load_rating_files(spark, pattern, table, cp)
    write_csv(second, os.path.join(landing, "b"))
    loads.load_rating_files(spark, pattern, table, cp)
    out = loads.load_rating_files(spark, pattern, table, cp)
    expect = fact_ratings(first.unionAll(second)).collect()
    assert sorted(out.collect(), key=str) == sorted(expect, key=str)


def test_incremental_load_rejects_a_file_with_another_header(spark, scratch_dir):
    landing, cp = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "cp")
    table = f"reel_test.fact_bad_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS reel_test")
    wrong = spark.createDataFrame([("1", "1", "4", "5")], "user string, movie string, stars string, time string")
    write_csv(wrong, os.path.join(landing, "a"))
    with pytest.raises(Exception):
        loads.load_rating_files(spark, os.path.join(landing, "*", "*.csv"), table, cp)


def test_incremental_tag_load_keeps_tag_text(spark, scratch_dir):
    landing, cp = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "cp")
    table = f"reel_test.tags_inc_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS reel_test")
    rows = spark.createDataFrame([("1", "1", "  Twist, \"Ending\" ", "1"), ("1", "2", "", "2"), ("1", "3", None, "3"), ("1", "4", "café", "4")], TAGS)
    write_csv(rows, os.path.join(landing, "a"))
    out = loads.load_tag_files(spark, os.path.join(landing, "*", "*.csv"), table, cp)
    assert sorted(out.collect(), key=str) == sorted(fact_tags(rows).collect(), key=str)


def test_streaming_summary_and_tag_index_match_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    a = _ratings(spark, [("1", "1", "4", "10"), ("2", "07", "2", "20"), ("3", "x", "1", "5")])
    b = _ratings(spark, [("1", "7", "5", "1"), ("2", "1", None, "99")])
    a.write.parquet(os.path.join(landing, "1"))
    summary_table = f"reel_test.sum_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS reel_test")
    pattern = os.path.join(landing, "*", "*.parquet")
    live.maintain_rating_summary(spark, pattern, summary_table, os.path.join(scratch_dir, "cp1"))
    b.write.parquet(os.path.join(landing, "2"))
    out = live.maintain_rating_summary(spark, pattern, summary_table, os.path.join(scratch_dir, "cp1"))
    assert sorted(out.collect(), key=str) == sorted(movie_rating_summary(a.unionAll(b)).collect(), key=str)

    movies = spark.createDataFrame([("1", "A (1990)", "x"), ("1", "A (1990)", "x"), ("07", "B", "x")], "movieId string, title string, genres string")
    t = spark.createDataFrame([("1", "1", "epic", "1"), ("1", "07", "epic", "2"), ("1", "7", "no", "3"), ("2", "1", None, "4")], TAGS)
    tag_landing = os.path.join(scratch_dir, "tags")
    t.write.parquet(os.path.join(tag_landing, "1"))
    idx = live.maintain_tag_index(spark, os.path.join(tag_landing, "*", "*.parquet"), movies,
                                  f"reel_test.idx_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "cp2"))
    assert sorted(idx.collect(), key=str) == sorted(tag_movie_index(movies, t).collect(), key=str)


def test_watermark_drops_events_later_than_a_day(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    day = 86400
    batches = [
        [("1", "1", "4", str(10 * day)), ("1", "1", "4", str(10 * day + 60))],
        [("1", "2", "4", str(13 * day))],
        # A batch drops what the watermark before the previous one excludes.
        [("1", "2", "4", str(13 * day + 60))],
        [("1", "1", "4", str(10 * day + 120)), ("1", "3", "4", str(13 * day - 3600))],
        [("1", "9", "4", str(20 * day))],
    ]
    for i, rows in enumerate(batches):
        # Files are taken oldest first; keep arrival times distinct.
        time.sleep(1.1)
        _ratings(spark, rows).write.parquet(os.path.join(landing, str(i + 1)))
    spark.sql("CREATE DATABASE IF NOT EXISTS reel_test")
    out = live.maintain_hourly_counts(spark, os.path.join(landing, "*", "*.parquet"), f"reel_test.hourly_{uuid.uuid4().hex[:8]}",
                                      os.path.join(scratch_dir, "cp"))
    got = {(r["movieId"], r["window_start"]): r["ratings"] for r in out.collect()}
    assert got[(1, 10 * day)] == 2
    assert got[(3, 13 * day - 3600)] == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_and_facts_need_no_shuffle_or_python(spark, data_dir):
    from reelhouse.sources.raw import read_raw

    d = os.path.join(data_dir, "sf0.001")
    for df in (dim_movies(read_raw(spark, d, "movies")), fact_ratings(read_raw(spark, d, "ratings")),
               fact_tags(read_raw(spark, d, "tags"), compat=True)):
        text = _plan(df)
        assert "Exchange" not in text and "Python" not in text


def test_retention_reads_the_ratings_once(spark, data_dir):
    text = analytics.user_cohort_retention_job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Relation [") == 1 and "Join" not in text


def test_summary_has_one_shuffle_with_partial_aggregation_and_pruned_scan(spark, data_dir):
    from reelhouse.sources.raw import read_raw

    df = movie_rating_summary(read_raw(spark, os.path.join(data_dir, "sf0.001"), "ratings"))
    text = _plan(df)
    assert text.count("Exchange hashpartitioning") == 1 and "partial_avg" in text
    assert "userId" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_daily_counts_merge_changed_days_across_runs(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    day = 86400
    a = _ratings(spark, [("1", "1", "4", str(10 * day + 5)), ("1", "2", "3", str(11 * day)), ("2", "x", "1", "7")])
    b = _ratings(spark, [("1", "1", "2", str(10 * day + 99)), ("3", "3", None, str(2 * day)), ("4", "1", "5", "x")])
    c = _ratings(spark, [("5", " 2", "n/a", str(11 * day + 1))])
    spark.sql("CREATE DATABASE IF NOT EXISTS reel_test")
    table = f"reel_test.daily_{uuid.uuid4().hex[:8]}"
    cp = os.path.join(scratch_dir, "cp")
    pattern = os.path.join(landing, "*", "*.parquet")
    a.write.parquet(os.path.join(landing, "1"))
    b.write.parquet(os.path.join(landing, "2"))
    live.maintain_daily_movie_counts(spark, pattern, table, cp)
    c.write.parquet(os.path.join(landing, "3"))
    out = live.maintain_daily_movie_counts(spark, pattern, table, cp)
    want = live.daily_movie_counts(a.unionAll(b).unionAll(c)).collect()
    assert sorted(out.collect(), key=str) == sorted(want, key=str)


def test_replay_counts_and_sessions_read_as_a_stream_match_batch(spark, scratch_dir):
    from reelhouse.plans.analytics import user_rating_sessions
    from reelhouse.plans.quality import dedupe_rating_replays

    landing = os.path.join(scratch_dir, "landing")
    a = _ratings(spark, [("1", "1", "4", "1000"), ("1", "1", "4", "1000"), ("1", "2", "3", "4000"), (None, None, None, None)])
    b = _ratings(spark, [("1", "1", "4", "1000"), ("1", "3", "5", "2500"), ("2", "1", "1", "x"), (" 2", "9", "2", "10")])
    a.write.parquet(os.path.join(landing, "1"))
    b.write.parquet(os.path.join(landing, "2"))
    spark.sql("CREATE DATABASE IF NOT EXISTS reel_test")
    pattern = os.path.join(landing, "*", "*.parquet")
    replays = live.maintain_replay_counts(spark, pattern, f"reel_test.replays_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "cp1"))
    assert sorted(replays.collect(), key=str) == sorted(dedupe_rating_replays(a, b).collect(), key=str)
    sessions = live.maintain_rating_sessions(spark, pattern, f"reel_test.sessions_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "cp2"))
    want = user_rating_sessions(a, b).collect()
    assert sorted(sessions.collect(), key=str) == sorted(want, key=str)
    got = {(r["userId"], r["session_start"]): (r["session_end"], r["ratings"]) for r in want}
    assert got == {(1, 1000): (4000, 5), (2, 10): (10, 1)}


def test_results_with_a_key_for_nearly_every_row_keep_no_state(spark, scratch_dir):
    landing, table = os.path.join(scratch_dir, "landing"), f"reel_test.sessions_{uuid.uuid4().hex[:8]}"
    pattern, cp = os.path.join(landing, "*", "*.parquet"), os.path.join(scratch_dir, "cp")
    _ratings(spark, [("1", "1", "4", "1000"), ("1", "2", "4", "4000")]).write.parquet(os.path.join(landing, "1"))
    spark.sql("CREATE DATABASE IF NOT EXISTS reel_test")
    assert live.maintain_rating_sessions(spark, pattern, table, cp).count() == 2
    # A late row joins the two sessions, and a run without new rows changes nothing.
    _ratings(spark, [("1", "3", "5", "2500")]).write.parquet(os.path.join(landing, "2"))
    for _ in range(2):
        found = live.maintain_rating_sessions(spark, pattern, table, cp)
        assert [tuple(r) for r in found.select("userId", "session_start", "session_end", "ratings").collect()] == [(1, 1000, 4000, 3)]
    assert not os.path.exists(os.path.join(cp, "state"))
