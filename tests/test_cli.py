"""The command line builds the five warehouse tables in a fresh process."""

import os
import subprocess
import sys
import tempfile
import uuid
from pathlib import Path


def _run(*args: str) -> dict[str, str]:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    work = tempfile.mkdtemp(prefix="reel-cli-")
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    out = subprocess.run(
        [sys.executable, "-m", "reelhouse", *args, "--database", f"cli_{uuid.uuid4().hex[:8]}"],
        cwd=work, env=env, capture_output=True, text=True, timeout=600, check=True,
    )
    return dict(line.split("\t") for line in out.stdout.strip().splitlines() if "\t" in line)


def test_build_command_prints_a_count_per_table(data_dir):
    rows = _run("build", "--tables", os.path.join(data_dir, "sf0.001"))
    assert set(rows) == {"dim_movies", "fact_ratings", "fact_tags", "movie_rating_summary", "tag_movie_index"}
    assert all(int(v) > 0 for v in rows.values())


def test_load_command_takes_csv_files_to_all_tables():
    # Made-up deliveries: one table in two files, one with another column order.
    files = Path(tempfile.mkdtemp(prefix="reel-csv-"))
    (files / "movies.csv").write_text('movieId,title,genres\n1,"One, Two (1999)",Drama\n2,Three (2001),Comedy|War\n')
    (files / "tags.csv").write_text("tag,userId,movieId,timestamp\nslow,1,1,1500000000\nslow,2,2,1500000001\n")
    (files / "ratings.csv").mkdir()
    (files / "ratings.csv" / "a.csv").write_text("userId,movieId,rating,timestamp\n1,1,4.0,1500000000\n2,1,3.5,1500000001\n")
    (files / "ratings.csv" / "b.csv").write_text("userId,movieId,rating,timestamp\n1,2,2.0,1500000002\n")
    rows = _run("load", "--files", str(files))
    assert rows == {"dim_movies": "2", "fact_ratings": "3", "fact_tags": "2", "movie_rating_summary": "2", "tag_movie_index": "1"}
