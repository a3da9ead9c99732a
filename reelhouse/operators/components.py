"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, without its
    lineage. The folder is the session's ``spark.checkpoint.dir``; where that
    is unset, one under the warehouse folder, which executors share too."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return df.checkpoint(eager=True)


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node u to the smallest of them and u.

    With ``both_ways`` u keeps its larger neighbours only (they move to the
    smallest neighbour); without, the smaller ones and u itself move.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = edges.join(least, "u")
    if both_ways:
        moved = moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    return moved.filter("u > v").distinct()


def connected_components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """Per node of the undirected edges (long columns ``u`` and ``v``): node
    and component, the smallest node reachable from it.

    Alternates large-star and small-star steps, which need a number of rounds
    that grows with the logarithm of the graph, also for long chains. Each
    round is checkpointed. Edges with a null end are ignored; a node that has
    only an edge to itself is its own component. No edges: no rows.
    """
    given = edges.select(F.col(u).cast("long").alias("u"), F.col(v).cast("long").alias("v")).dropna()
    alone = given.filter("u = v").select("u")
    state = materialize(given.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    check = [F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
    before = state.agg(*check).first()
    while before[0]:
        state = materialize(_stars(_stars(state, True), False))
        after = state.agg(*check).first()
        if after == before:
            break
        before = after
    nodes = state.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    linked = nodes.unionByName(roots)
    rest = alone.distinct().join(linked, F.col("u") == F.col("node"), "left_anti").select(F.col("u").alias("node"), F.col("u").alias("component"))
    return linked.unionByName(rest)
