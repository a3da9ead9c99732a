"""Raw landed tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.schema import bind_schema
from reelhouse.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` ('movies', 'ratings', 'rating_updates' or 'tags')
    from ``tables_dir``, bound to its all-text contract.

    The table is stored as ``<tables_dir>/<name>.parquet``. Binding by name
    keeps later column pruning intact: only the columns a query uses are read.
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    df = spark.read.parquet(path)
    return bind_schema(df, RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else df
