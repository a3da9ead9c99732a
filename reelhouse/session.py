"""Session settings for running the jobs on a large cluster.

The library's functions never change session settings; these defaults are
for the command line and for teams building their own session. Each is
applied only when the submitter has not set it already.
"""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Adaptive execution re-plans at runtime from measured sizes: it coalesces
# small shuffle partitions, splits skewed join partitions (the hot catalogue
# entries hold a large share of ratings) and turns a join into a broadcast
# only when one side measures under the threshold.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Many initial shuffle partitions; adaptive execution merges small ones.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str, overrides: dict[str, str] | None = None) -> SparkSession:
    """A session with CLUSTER_DEFAULTS for every key the submitted
    configuration leaves unset, plus ``overrides``."""
    submitted = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in CLUSTER_DEFAULTS.items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    for key, value in (overrides or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
