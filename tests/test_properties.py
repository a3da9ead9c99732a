"""Properties over generated dirty rows: row counts kept, counts that add
up, and results that do not depend on partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions import parse_decimal
from reelhouse.plans.warehouse import fact_ratings, fact_tags, movie_rating_summary, tag_movie_index

ID = st.one_of(st.none(), st.sampled_from(["1", "01", " 2", "2", "3", "-1", "x", "", "4.0", "userId", "movieId"]))
RATING = st.one_of(st.none(), st.sampled_from(["4", "3.5", " 0.5", "n/a", "4,5", "", "6.0", "-1", "5.0", "rating"]))
TS = st.one_of(st.none(), st.sampled_from(["1500000000", "x", "", "1500000000.0", "1600000000000", " 43200", "0"]))
TAG = st.one_of(st.none(), st.sampled_from(["epic", "Epic", " epic", "", "café", "slow", "tag"]))
TITLE = st.one_of(st.none(), st.sampled_from(["A (1990)", "B, The (1991)", "C (Alt) (1992)", "D"]))

RATINGS = "userId string, movieId string, rating string, timestamp string"
TAGS = "userId string, movieId string, tag string, timestamp string"
MOVIES = "movieId string, title string, genres string"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(ID, ID, RATING, TS), max_size=40))
def test_facts_keep_rows_and_summary_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, RATINGS)
    assert fact_ratings(df).count() == len(rows)
    summary = movie_rating_summary(df)
    total = summary.agg(F.sum("no_rating")).first()[0] or 0
    assert total == df.filter(parse_decimal("rating").isNotNull()).count()
    assert summary.count() == df.select(F.col("movieId").try_cast("int")).distinct().count()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(ID, ID, TAG, TS), max_size=30), st.lists(st.tuples(ID, TITLE), max_size=10))
def test_index_lists_add_up_to_joined_rows_with_a_title(spark, tag_rows, movie_rows):
    tags = spark.createDataFrame(tag_rows, TAGS)
    movies = spark.createDataFrame([(m, t, "Drama") for m, t in movie_rows], MOVIES)
    assert fact_tags(tags).count() == len(tag_rows)
    joined_with_title = sum(
        1 for _, tm, _, _ in tag_rows for mm, title in movie_rows if tm is not None and tm == mm and title is not None
    )
    lists = tag_movie_index(movies, tags).select(F.size("movies").alias("n")).collect()
    assert sum(r["n"] for r in lists) == joined_with_title


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(ID, ID, RATING, TS), min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_summary_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, RATINGS)
    one = sorted(movie_rating_summary(df.coalesce(1)).collect(), key=str)
    many = sorted(movie_rating_summary(df.repartition(parts)).collect(), key=str)
    assert one == many
