"""Token counts of whole texts, for budgeting and length limits."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.arrays import slices
from reelhouse.llm.tokens import SharedTokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The UTF-8 bytes and tokens of every text, without special tokens added.

    Pre-tokens that are whole vocabulary entries are counted at once; only the
    rest go through the tokenizer's merges, once per distinct string. One row
    comes back for each input row, repeated rows included: the id, n_bytes,
    n_tokens and over_limit (more than ``limit`` tokens). A null text counts as
    empty: 0 bytes, 0 tokens. Other columns are ignored. No shuffle.
    """
    shared = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.counter()
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            n = [counter.counts(texts.slice(lo, hi - lo).to_pylist()) for lo, hi in slices(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(np.concatenate(n) if n else np.zeros(0, np.int64), pa.int64())],
                names=[id_column, "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    schema = T.StructType([rows.schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 1,024 tokens."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
