"""Running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.components import materialize


def totals_before(df: DataFrame, group: Sequence[str], order: Sequence[Column], values: Mapping[str, Column]) -> DataFrame:
    """``df`` with, for each name of ``values``, the sum of that expression over
    the rows of the same group that come earlier in ``order`` (0 for the first
    row), and as ``<name>_total`` the sum over the whole group.

    Rows are dealt over tasks by ranges of group and order, so a hot group
    spreads over many of them. Every range starts from the totals of the ranges
    before it, which are as few as there are ranges and groups. Rows whose
    ``order`` is equal come one after another in no set order. Null is an
    ordinary group; null values add nothing. No ``group``: all rows are one.
    """
    inner = {name: f"_value_{name}" for name in values}
    dealt = df.withColumns({inner[name]: value for name, value in values.items()})
    dealt = dealt.repartitionByRange(*[F.col(g).asc() for g in group], *order).withColumn("_range", F.spark_partition_id())
    dealt = materialize(dealt)  # a range must stay the same in both uses below
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*group, "_range").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in inner.values()])
    starts = sums.select(
        *group, "_range", F.lit(True).alias("_start"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in inner.values()],
        *[F.sum(c).over(whole).alias(f"{name}_total") for name, c in inner.items()],
    )
    # The start of each range takes part as its first row.
    rows = dealt.withColumn("_start", F.lit(False)).unionByName(starts, allowMissingColumns=True)
    local = Window.partitionBy(*group, "_range")
    before = local.orderBy(F.col("_start").desc(), *order).rowsBetween(Window.unboundedPreceding, -1)
    first = local.orderBy(F.col("_start").desc(), *order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.select(
        *df.columns, "_start",
        *[F.sum(c).over(before).alias(name) for name, c in inner.items()],
        *[F.first(f"{name}_total", ignorenulls=True).over(first).alias(f"{name}_total") for name in values],
    )
    return found.filter(~F.col("_start")).drop("_start")
