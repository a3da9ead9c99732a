import os
import uuid

import pytest

from helpers import same_rows
from reelhouse.operators.schema import MissingColumnError
from reelhouse.plans import deliveries
from reelhouse.plans.deliveries import load_delivery, load_warehouse, table_of
from reelhouse.plans.warehouse import fact_ratings
from reelhouse.schemas import RAW_RATINGS

FILES = {
    "movies.csv": 'movieId,title,genres\n1,"Tide, The (1990)",Drama\n2,"A ""new"" line\nbreak (1991)",\n1,"Tide, The (1990)",Drama\n',
    "ratings-1.csv": "userId,movieId,rating,timestamp\n1,1,4.0,1000000000\n,2,3.5,\n",
    "more/tags-a.csv": "userId,movieId,tag,timestamp\n1,1,slow,1400000000\n2,2,,1400000000\n",
    "rating_updates/part-0.csv": "timestamp,rating,movieId,userId\n1000000009,5.0,2,7\n",
}


def deliver(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


@pytest.fixture()
def databases():
    return [f"{layer}_{uuid.uuid4().hex[:8]}" for layer in ("raw", "house")]


def counts(df):
    return {(r.layer, r.table_name): r.row_count for r in df.collect()}


def test_each_file_is_bound_by_its_header_and_loaded_once(spark, scratch_dir, databases):
    deliver(scratch_dir, FILES)
    first = counts(load_warehouse(spark, scratch_dir, *databases))
    assert first == {
        ("raw", "movies"): 3, ("raw", "ratings"): 3, ("raw", "tags"): 2, ("warehouse", "dim_movies"): 3, ("warehouse", "fact_ratings"): 3,
        ("warehouse", "fact_tags"): 2, ("warehouse", "movie_rating_summary"): 2, ("warehouse", "tag_movie_index"): 2,
    }
    stored = spark.table(f"{databases[0]}.ratings").select(*RAW_RATINGS.fieldNames()).collect()
    rows = [("1", "1", "4.0", "1000000000"), (None, "2", "3.5", None), ("7", "2", "5.0", "1000000009")]
    assert same_rows(stored, rows)
    assert same_rows(spark.table(f"{databases[1]}.fact_ratings").collect(), fact_ratings(spark.createDataFrame(rows, RAW_RATINGS)).collect())
    assert counts(load_warehouse(spark, scratch_dir, *databases)) == first
    deliver(scratch_dir, {"tags/late.csv": "tag,userId,movieId,timestamp,note\nnew,3,1,5,x\n"})
    assert [p.rsplit("/", 1)[1] for p in load_delivery(spark, scratch_dir, databases[0])] == ["late.csv"]
    assert spark.table(f"{databases[0]}.tags").count() == 3


def test_a_missing_column_is_named_before_anything_is_loaded(spark, scratch_dir, databases):
    deliver(scratch_dir, FILES | {"ratings-2.csv": "userId,movieId,stars,timestamp\n1,1,4.0,1\n"})
    with pytest.raises(MissingColumnError, match=r"ratings-2\.csv.*missing column\(s\) rating"):
        load_delivery(spark, scratch_dir, databases[0])
    assert spark.table(f"{databases[0]}.movies").count() == 0


def test_a_stopped_load_starts_over(spark, scratch_dir, databases, monkeypatch):
    deliver(scratch_dir, FILES)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # the rows are written, their files not yet noted
        patched.setattr(deliveries, "_note_files", stop)
        with pytest.raises(KeyboardInterrupt):
            load_delivery(spark, scratch_dir, databases[0])
    assert len(load_delivery(spark, scratch_dir, databases[0])) == 4
    assert spark.table(f"{databases[0]}.ratings").count() == 3


def test_a_catalog_without_memory_finds_the_loads(spark, scratch_dir, databases):
    """Dropping a table with a folder of its own keeps the folder."""
    deliver(scratch_dir, FILES)
    load_delivery(spark, scratch_dir, databases[0])
    for name in ("movies", "ratings", "tags", "loaded_files"):
        spark.sql(f"DROP TABLE {databases[0]}.{name}")
    assert load_delivery(spark, scratch_dir, databases[0]) == []
    assert spark.table(f"{databases[0]}.ratings").count() == 3


def test_files_are_told_by_their_names():
    assert [table_of(f"file:/in/{p}") for p in ("Movies.csv", "rating_updates/part-0.csv", "tags/movies.csv")] == ["movies", "ratings", "movies"]
    with pytest.raises(ValueError, match=r"people\.csv"):
        table_of("file:/in/people.csv")
