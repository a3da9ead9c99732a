"""Catalogue records that describe the same film, found from title and genres."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.titles import TRAILING_YEAR, title_year
from reelhouse.operators.components import materialize
from reelhouse.sources.raw import read_raw

# Two titles meet if they share two of this many rarest words of each.
RARE_WORDS = 4
CLOSE_TITLE = 0.6
RARE_LEVEL = 0.01


def _plain(text: Column) -> Column:
    """Words in one case, with single spaces for all else. Upper case comes
    first, as some letters have one upper and several lower forms."""
    return F.trim(F.regexp_replace(F.lower(F.upper(text)), r"[^\p{L}\p{N}]+", " "))


def _words(title: Column) -> Column:
    """The distinct words of a title without its year."""
    return F.array_remove(F.array_distinct(F.split(_plain(F.regexp_replace(title, TRAILING_YEAR, "")), " ")), "")


def _squashed(title: Column) -> Column:
    return F.replace(_plain(title), F.lit(" "), F.lit(""))


def match_probabilities(pairs: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that a pair is the same film, for each level of likeness
    of title (rows) and genres (columns), from the number of ``pairs`` of each.

    Expectation-maximisation without labels: how often films and chance pairs
    show each level follows from the probabilities, and those from that. Pairs
    alike in both, the last cell, are taken as the same film, and those with few
    title words in common, the first row, as different ones: that tells the two
    kinds apart.
    """
    levels = np.add.outer(*(np.linspace(0, 0.5, n) for n in pairs.shape))
    found = levels**4
    for _ in range(rounds):
        found[-1, -1], found[0] = 1, 0
        kinds = []
        for part in (pairs * found, pairs * (1 - found)):
            # No level is impossible, only rare where no pair shows it.
            title, genres = part.sum(axis=1) + RARE_LEVEL, part.sum(axis=0) + RARE_LEVEL
            kinds.append((part.sum() + RARE_LEVEL) * np.outer(title / title.sum(), genres / genres.sum()))
        found = kinds[0] / (kinds[0] + kinds[1])
    found[-1, -1], found[0] = 1, 0
    return found


def _candidates(entries: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of different entries that may be the same film: equal
    titles but for signs and spaces, or the same year and two rare words."""
    title = F.col("entry.title")
    words = entries.select("entry", F.explode(_words(title)).alias("word"))
    use = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rare = words.join(use, "word").groupBy("entry").agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "word"))), 1, RARE_WORDS)["word"].alias("w"))
    w = F.sort_array("w")
    twos = F.array(*(F.concat_ws(" ", F.get(w, F.lit(i)), F.get(w, F.lit(j))) for i, j in combinations(range(RARE_WORDS), 2)))
    # With one word only, every two is that word or nothing.
    year = F.coalesce(title_year(title).cast("string"), F.lit("-"))
    by_words = rare.select("entry", F.explode(F.array_distinct(F.filter(twos, lambda t: (F.size("w") == 1) & (t != "") | t.contains(" ")))).alias("two"))
    keys = by_words.select("entry", F.concat_ws(" ", year, "two").alias("key"))
    keys = keys.unionByName(entries.select("entry", _squashed(title).alias("key")).filter("key <> ''"))
    a, b = keys.withColumnRenamed("entry", "a"), keys.withColumnRenamed("entry", "b")
    return a.join(b, "key").filter("a < b").select("a", "b").distinct()


def _levels(pairs: DataFrame) -> DataFrame:
    """Likeness of title (0 to 2) and of genres (0 to 2) of each pair; films of
    different years are left out."""
    (ta, tb), (ga, gb) = ((F.col(f"a.{c}"), F.col(f"b.{c}")) for c in ("title", "genres"))
    wa, wb = _words(ta), _words(tb)
    shared = F.size(F.array_intersect(wa, wb)) / F.greatest(F.size(F.array_union(wa, wb)), F.lit(1))
    same_title = (_squashed(ta) == _squashed(tb)) | (shared == 1)
    listed = [F.array_sort(F.array_distinct(F.split(g, r"\|"))) for g in (ga, gb)]
    title = F.when(same_title, 2).when(shared >= CLOSE_TITLE, 1).otherwise(0)
    genres = F.when(listed[0].eqNullSafe(listed[1]), 2).when(F.arrays_overlap(*listed), 1).otherwise(0)
    other_year = F.coalesce(title_year(ta) != title_year(tb), F.lit(False))
    return pairs.filter(~other_year).select("a", "b", title.alias("title_level"), genres.alias("genres_level"))


def catalogue_record_links(movies: DataFrame) -> DataFrame:
    """Pairs of distinct catalogue records that are the same film with a
    probability above 0.5, the smaller by title, genres and movieId first.

    Ids play no part: likeness and its weights come from the distinct titles with
    genres. Records that differ in id only, or besides in the case, signs and
    spaces of the title, are always linked. Null titles and header rows are left
    out. Popular titles are compared within their year, and by their rarest words.
    """
    records = movies.filter("title is not null and title <> 'title'").select(F.struct("title", "genres").alias("entry"), "movieId").distinct()
    entries = materialize(records.select("entry").distinct())
    pairs = materialize(_levels(_candidates(entries)))
    counts = np.zeros((3, 3))
    for row in pairs.groupBy("title_level", "genres_level").count().collect():
        counts[row["title_level"], row["genres_level"]] = row["count"]
    table = F.array(*(F.lit(float(p)) for p in match_probabilities(counts).flatten()))
    found = pairs.select("a", "b", table[F.col("title_level") * 3 + F.col("genres_level")].alias("probability")).filter("probability > 0.5")
    found = found.unionByName(entries.select(F.col("entry").alias("a"), F.col("entry").alias("b"), F.lit(1.0).alias("probability")))
    first, second = (records.select(F.col("entry").alias(side), F.col("movieId").alias(f"movieId_{side}")) for side in "ab")
    before = F.struct("a", "movieId_a") < F.struct("b", "movieId_b")
    linked = found.join(first, "a").join(second, "b").filter(before)
    return linked.select(*(F.col(c).alias(n) for s in "ab" for c, n in ((f"movieId_{s}", f"movieId_{s}"), (f"{s}.title", f"title_{s}"), (f"{s}.genres", f"genres_{s}"))), "probability")


def catalogue_record_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_record_links(read_raw(spark, tables_dir, "movies"))
