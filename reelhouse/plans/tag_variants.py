"""Misspelled tags: pairs of tags that differ by one letter."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.tags import tag_normal_form
from reelhouse.operators.components import materialize
from reelhouse.sources.raw import read_raw


def tag_spelling_variants(*tags: DataFrame) -> DataFrame:
    """Pairs of normalized tags that one inserted, deleted or replaced code
    point turns into each other, with the events of both over all ``tags``.

    Every tag is filed under itself and under each way to leave out one of its
    letters. Tags that differ by a replaced letter share such an entry at the same
    place, and one that lacks a letter is itself an entry of the other. Only tags
    that meet there are compared, which are the pairs found and chance equals of a
    64-bit hash.

    A tag has as many entries as letters, so they are many times the tags' size,
    which is what Spark estimates them by. The joins are therefore told to sort
    and merge: a broadcast would bring all entries to the driver.
    """
    spellings = reduce(DataFrame.unionAll, [t.select("tag") for t in tags]).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    events = spellings.select(tag_normal_form("tag").alias("tag"), "n")
    forms = materialize(events.groupBy("tag").agg(F.sum("n").alias("n")).withColumn("id", F.xxhash64("tag")))
    forms = forms.filter("tag is not null")  # Earlier, Spark would normalize every event to filter it.
    places = forms.select("id", "tag", F.explode(F.sequence(F.lit(0), F.length("tag"))).alias("place"))
    without = F.concat(F.expr("left(tag, place - 1)"), F.expr("substring(tag, place + 1)"))
    entries = places.select("id", "place", F.when(F.col("place") == 0, F.col("id")).otherwise(F.xxhash64(without)).alias("rest"))
    other = entries.select(F.col("id").alias("id2"), F.col("place").alias("place2"), "rest")
    met = entries.join(other.hint("merge"), "rest").filter("place > 0 and (place2 = 0 or place2 = place and id < id2)")
    first, second = (forms.select(F.col("id").alias(i), F.struct((-F.col("n")).alias("less"), "tag").alias(name)).hint("merge") for i, name in (("id", "a"), ("id2", "b")))
    # A letter left out of a double one gives the same entry twice.
    pairs = met.select("id", "id2").distinct().join(first, "id").join(second, "id2").filter(F.levenshtein("a.tag", "b.tag") == 1)
    tag, variant = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(tag["tag"].alias("tag"), variant["tag"].alias("variant"), (-tag["less"]).alias("n_tag"), (-variant["less"]).alias("n_variant"))


def tag_spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_spelling_variants(read_raw(spark, tables_dir, "tags"), spark.read.parquet(os.path.join(tables_dir, "tag_updates.parquet")))
