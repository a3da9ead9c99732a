"""Schema operators, relational operators, CSV and catalog sources and
sinks, on small rows built here."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from reelhouse.operators.relational import collect_sorted, duplicate_keys, preview, sorted_key_counts
from reelhouse.operators.schema import MissingColumnError, bind_schema, drop_header_rows, project_columns
from reelhouse.plans.warehouse import fact_ratings, land_raw, movie_rating_summary, tag_movie_index
from reelhouse.schemas import RAW_MOVIES, RAW_RATINGS
from reelhouse.sources.catalog import append_table, ensure_database, replace_table, table_scan
from reelhouse.sources.csv import read_csv, read_csv_by_position, write_csv

RATINGS = "userId string, movieId string, rating string, timestamp string"
MOVIES = "movieId string, title string, genres string"
TAGS = "userId string, movieId string, tag string, timestamp string"


def test_bind_schema_by_case_insensitive_name(spark):
    df = spark.createDataFrame([("5", "u", "1", "r", "x")], "timestamp string, USERID string, movieid string, Rating string, note string")
    out = bind_schema(df, RAW_RATINGS)
    assert out.columns == ["userId", "movieId", "rating", "timestamp"]
    assert out.collect()[0] == ("u", "1", "r", "5")


def test_bind_schema_names_missing_column(spark):
    df = spark.createDataFrame([("u", "1")], "userId string, movieId string")
    with pytest.raises(MissingColumnError, match="rating, timestamp"):
        bind_schema(df, RAW_RATINGS)


def test_drop_header_rows_keeps_partial_matches_and_repeats(spark):
    df = spark.createDataFrame(
        [("userId", "movieId", "rating", "timestamp"), ("userId", "7", "rating", "timestamp"), ("1", "2", "3", "4"),
         ("1", "2", "3", "4"), (None, None, None, None), ("userid", "movieId", "rating", "timestamp")],
        RATINGS,
    )
    assert len(drop_header_rows(df).collect()) == 5


def test_project_columns(spark):
    df = spark.createDataFrame([("u", "m", "t", "9")], TAGS)
    out = project_columns(df, [("movieId", "movie_id"), ("userId", "user_id"), ("tag", "tag")])
    assert out.columns == ["movie_id", "user_id", "tag"] and out.collect()[0] == ("m", "u", "t")


def test_summary_merges_padded_ids_and_keeps_null_group(spark):
    df = spark.createDataFrame(
        [("1", "07", "4", "10"), ("2", "7", "n/a", "5"), ("3", "x", "2.0", "7"), ("4", None, None, "x"),
         ("5", "8", None, "3"), ("5", "8", "", "9")],
        RATINGS,
    )
    rows = {r["movieId"]: r for r in movie_rating_summary(df).collect()}
    assert (rows[7]["avg_rating"], rows[7]["total_rating"], rows[7]["no_rating"], rows[7]["first_rated_ts"], rows[7]["last_rated_ts"]) == (4.0, 4.0, 1, 5, 10)
    assert rows[None]["no_rating"] == 1 and rows[None]["first_rated_ts"] == 7
    assert rows[8]["avg_rating"] is None and rows[8]["total_rating"] is None and rows[8]["no_rating"] == 0
    assert (rows[8]["first_rated_ts"], rows[8]["last_rated_ts"]) == (3, 9)


def test_tag_index_exact_text_duplicates_and_case(spark):
    movies = spark.createDataFrame(
        [("1", "Toy Story (1995)", "x"), ("2", "Jumanji (1995)", "x"), ("3", "Golden Eye (1995)", "x"),
         ("7", "Seven", "x"), ("2", "Jumanji (1995)", "x"), ("9", None, "x")],
        MOVIES,
    )
    tags = spark.createDataFrame(
        [("1", "1", "epic", "1"), ("1", "2", "epic", "2"), ("1", "3", "thriller", "2"), ("2", "07", "slow", "3"),
         ("3", "1", "Slow", "4"), ("4", "1", "slow", "5"), ("5", "2", "slow", "6"), ("6", "9", "gone", "7"),
         ("6", "404", "orphan", "8"), ("7", None, "x", "9")],
        TAGS,
    )
    got = {r["tag"]: r["movies"] for r in tag_movie_index(movies, tags).collect()}
    assert got["epic"] == ["Jumanji (1995)", "Jumanji (1995)", "Toy Story (1995)"]
    assert got["thriller"] == ["Golden Eye (1995)"]
    assert got["slow"] == ["Jumanji (1995)", "Jumanji (1995)", "Toy Story (1995)"]
    assert got["Slow"] == ["Toy Story (1995)"]
    assert got["gone"] == [] and "orphan" not in got and "x" not in got


def test_collect_sorted_distinct_and_empty_groups(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "a"), ("a", "b"), ("n", None), (None, "z")], "k string, v string")
    got = {r["k"]: r["out"] for r in collect_sorted(df, "k", "v", "out", distinct=True).collect()}
    assert got == {"a": ["a", "b"], "n": [], None: ["z"]}


def test_duplicate_and_sorted_key_counts(spark):
    df = spark.createDataFrame(
        [("10", "1"), ("2", "1"), ("10", "1"), (None, "1"), (None, "1"), ("2", None)], "userId string, movieId string"
    )
    dup = {(r["userId"], r["movieId"]): r["count"] for r in duplicate_keys(df, ["userId", "movieId"]).collect()}
    assert dup == {("10", "1"): 2, (None, "1"): 2}
    order = [(r["userId"], r["movieId"]) for r in sorted_key_counts(df, ["userId", "movieId"]).collect()]
    assert order == [(None, "1"), ("10", "1"), ("2", None), ("2", "1")]


def test_preview_is_repeatable_top_k(spark):
    df = spark.createDataFrame([(i if i % 5 else None,) for i in range(50)], "movieId int")
    rows = [r[0] for r in preview(df, ["movieId"], 5).collect()]
    assert rows == [None, None, None, None, None]
    df2 = spark.createDataFrame([(i,) for i in range(50, 0, -1)], "movieId int")
    assert [r[0] for r in preview(df2, ["movieId"], 3).collect()] == [1, 2, 3]


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # Titles made up for the test: commas, doubled quotes, accents, scripts, padding, empty and null.
    rows = [("1", 'He said "hi", then left (1999)', "Drama"), ("2", "Amélie (2001)", "Comedy|Romance"),
            ("3", "  padded  ", ""), ("4", None, "(no genres listed)"), ("5", "東京 (2003)", "Drama"),
            ("6", "line\nbreak (2000)", "Drama")]
    movies = spark.createDataFrame(rows, MOVIES)
    path = os.path.join(scratch_dir, "movies")
    write_csv(movies.select("genres", "movieId", "title"), path, single_file=True)
    back = read_csv(spark, path, RAW_MOVIES.fieldNames())
    assert sorted(back.collect(), key=str) == sorted(movies.collect(), key=str)


def test_csv_missing_header_column_raises(spark, scratch_dir):
    path = os.path.join(scratch_dir, "partial")
    write_csv(spark.createDataFrame([("1", "t")], "movieId string, title string"), path)
    with pytest.raises(MissingColumnError, match="genres"):
        read_csv(spark, path, RAW_MOVIES.fieldNames())


def test_headerless_read_keeps_every_header_line(spark, scratch_dir):
    movies = spark.createDataFrame([("1", "A (1990)", "Drama"), ("2", "B, The (1991)", "War")], MOVIES)
    for i in range(2):
        write_csv(movies, os.path.join(scratch_dir, f"f{i}"), single_file=True)
    back = read_csv_by_position(spark, os.path.join(scratch_dir, "f*", "*.csv"), RAW_MOVIES.fieldNames()).collect()
    assert len(back) == 6 and sum(1 for r in back if r["movieId"] == "movieId") == 2
    assert len(drop_header_rows(read_csv_by_position(spark, os.path.join(scratch_dir, "f*", "*.csv"), RAW_MOVIES.fieldNames())).collect()) == 4


def test_append_by_name_and_table_scan(spark):
    ensure_database(spark, "reel_test")
    table = f"reel_test.tags_{uuid.uuid4().hex[:8]}"
    tags = spark.createDataFrame([("1", "2", "epic", "5"), (None, "3", None, "6")], TAGS)
    append_table(tags, table)
    append_table(tags.select("timestamp", "tag", "movieId", "userId"), table)
    assert sorted(spark.table(table).collect(), key=str) == sorted(tags.collect() * 2, key=str)
    shuffle = spark.conf.get("spark.sql.shuffle.partitions")
    out = table_scan(spark, table, ["tag", "length(tag) AS n", "userId"]).collect()
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle
    assert sorted(out, key=str)[0]["n"] == 4


def test_partitioned_append_keeps_other_partitions(spark):
    ensure_database(spark, "reel_test")
    table = f"reel_test.facts_{uuid.uuid4().hex[:8]}"
    raw = spark.createDataFrame([("1", "1", "4", "1598006340"), ("1", "2", "3", "1262304000"), ("1", "3", "3", "x")], RATINGS)
    facts = fact_ratings(raw)
    append_table(facts, table, partition_by=["year"])
    append_table(facts.filter(F.col("year") == 2020), table, partition_by=["year"])
    years = sorted((r["year"] is None, r["year"]) for r in spark.table(table).collect())
    assert years == [(False, 2010), (False, 2020), (False, 2020), (True, None)]
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert len(parts) == 3


def test_replace_table_overwrites(spark):
    ensure_database(spark, "reel_test")
    table = f"reel_test.t_{uuid.uuid4().hex[:8]}"
    replace_table(spark.range(5), table)
    replace_table(spark.range(3), table)
    assert spark.table(table).count() == 3


def test_land_raw_counts_and_reruns_append(spark, scratch_dir):
    movies = spark.createDataFrame([("1", "A, The (1990)", "Drama")], MOVIES)
    ratings = spark.createDataFrame([("1", "1", "4", "5"), ("1", "1", "3", "6"), ("2", "1", "3", "6"), (None, "1", "1", "1"), (None, "1", "2", "2")], RATINGS)
    tags = spark.createDataFrame([("1", "1", "épique", "5")], TAGS)
    files = {}
    for name, df in (("movies", movies), ("ratings", ratings), ("tags", tags)):
        files[name] = os.path.join(scratch_dir, name)
        write_csv(df, files[name])
    db = f"reel_raw_{uuid.uuid4().hex[:8]}"
    first = {r["table_name"]: (r["rows_landed"], r["repeated_pairs"]) for r in land_raw(spark, files, db).collect()}
    assert first == {"movies": (1, None), "ratings": (5, 2), "tags": (1, None)}
    land_raw(spark, files, db)
    assert spark.table(f"{db}.ratings").count() == 10
    assert spark.table(f"{db}.tags").collect()[0]["tag"] == "épique"
