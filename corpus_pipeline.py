"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables) and returns what the next one reads;
all but the last return documents with their columns unchanged.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.contamination import drop_contaminated
from reelhouse.llm.near_duplicates import keep_one_per_class
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.quality_model import keep_good
from reelhouse.llm.secret_scan import redact_secrets


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scans", secrets),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table. Every stage's result is
    written to a new folder under the shared checkpoint folder and read back,
    so a lost executor repeats at most one stage."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
