"""Relational building blocks: text-key joins, grouped statistics, sorted
per-key lists, duplicate audits and repeatable previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_text_id(movies: DataFrame, events: DataFrame, key: str = "movieId") -> DataFrame:
    """Inner equi-join of events to catalogue rows on the id compared as exact
    text ('07' does not match '7'; nulls never match).

    A catalogue id listed twice doubles its event rows. The join strategy is
    left to the planner: adaptive execution turns it into a broadcast join
    when the measured catalogue side is small, and splits skewed partitions
    of hot ids otherwise.
    """
    return events.join(movies, on=key, how="inner")


def grouped_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    time: str,
    names: Sequence[str] = ("avg", "total", "count", "first", "last"),
) -> DataFrame:
    """Per key: mean, sum and count of non-null ``value``; min and max of
    non-null ``time`` over all rows of the group (rows with a null value
    included). Null keys form their own group. Computed as a partial
    aggregate per task and a final one after the shuffle, so a hot key never
    brings its raw rows to one task.
    """
    avg_n, total_n, count_n, first_n, last_n = names
    return df.groupBy(*keys).agg(
        F.avg(value).alias(avg_n),
        F.sum(value).alias(total_n),
        F.count(value).cast("int").alias(count_n),
        F.min(time).alias(first_n),
        F.max(time).alias(last_n),
    )


def collect_sorted(df: DataFrame, key: str, value: str, out: str, distinct: bool = False) -> DataFrame:
    """Per key, the list of non-null values sorted ascending by code point.

    ``distinct=False`` keeps one entry per row. To keep the shuffle small
    when values repeat, rows are first counted per (key, value) with a
    map-side partial aggregate; the list is then rebuilt from the counts.
    ``distinct=True`` keeps each value once. A key whose values are all null
    gets an empty list.
    """
    if distinct:
        return df.groupBy(key).agg(F.array_sort(F.collect_set(value)).alias(out))
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return lists_from_counts(counted, key, value, "_n", out)


def lists_from_counts(counted: DataFrame, key: str, value: str, count: str, out: str) -> DataFrame:
    """Per key, the sorted list holding each non-null value ``count`` times,
    from rows already counted per (key, value)."""
    pairs = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col(count).alias("n")))
    nested = counted.groupBy(key).agg(F.array_sort(F.collect_list(pairs)).alias("_vn"))
    expanded = F.flatten(F.transform("_vn", lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    return nested.select(key, expanded.alias(out))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Key combinations occurring in more than one row, with their count.
    Null is an ordinary key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def sorted_key_counts(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Rows per key combination, ordered ascending by the keys, nulls first.
    Text keys sort by code point, so '10' precedes '2'. The final sort is a
    range-partitioned distributed sort."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``keys`` ascending, nulls first: a repeatable
    top-k (each task keeps its own best ``n`` before a single merge)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
