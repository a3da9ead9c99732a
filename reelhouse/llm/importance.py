"""Importance resampling: documents drawn to resemble a target text set.

Every run of one or two words falls into one of 10,000 buckets. How much more
frequent a bucket is in the target than in the corpus is its gain; a document's
weight is the mean gain of its features. Gumbel noise on top of the weights
makes the highest scores a random draw by importance, without replacement, that
repeats for the same seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.arrays import slices
from reelhouse.operators.components import materialize
from reelhouse.operators.running import totals_before

BUCKETS = 10_000
# Everything but digits, lower-case letters and signs beyond ASCII parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_WORDS = 20
DRAWN_PERCENT = 25


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text (their number), the text of each feature, and its
    bucket. Features are single words, then pairs of neighbours. Null texts
    have none."""
    texts = texts.take(pa.array(range(len(texts))))  # ascii_lower misreads part of a longer array
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    solid = pc.greater(pc.binary_length(words), 0)  # a text may begin or end between words
    coded, owner = pc.dictionary_encode(words.filter(solid)), owner[solid.to_numpy(zero_copy_only=False)]
    index, known = coded.indices.to_numpy().astype(np.int64), [w.encode() for w in coded.dictionary.to_pylist()]
    single = np.array([crc32(w) for w in known], dtype=np.int64)
    # Neighbours: the indices beside themselves, shifted by one.
    near = owner[1:] == owner[:-1]
    pairs, place = np.unique((index[:-1] * len(known) + index[1:])[near], return_inverse=True)
    started = [crc32(b" ", c) for c in single.tolist()]
    a, b = np.divmod(pairs, max(len(known), 1))
    double = np.array([crc32(known[j], started[i]) for i, j in zip(a.tolist(), b.tolist(), strict=True)], dtype=np.int64)
    buckets = np.concatenate([single[index], double[place]]) % BUCKETS
    return np.bincount(owner, minlength=len(texts)), np.concatenate([owner, owner[1:][near]]), buckets


def bucket_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. A task sends at
    most one number for each bucket, and Spark's driver gets their sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                found += np.bincount(text_features(batch.column(0).slice(lo, hi - lo))[2], minlength=BUCKETS)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["bucket", "n"])

    parts = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    sums = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, dtype=np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its share in the target
    over that in the corpus, both smoothed by one, rounded down."""
    s_all, t_all = int(corpus.sum()), int(target.sum())
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS)))) for s, t in pairs], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, n_words, n_features and weight of every row: the mean gain of
    its features, rounded down; 0 for texts without words. No shuffle."""
    rows = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                words, owner, buckets = text_features(batch.column(1).slice(lo, hi - lo))
                size, total = np.bincount(owner, minlength=hi - lo), np.zeros(hi - lo, dtype=np.int64)
                np.add.at(total, owner, gains.take(buckets))
                columns = [batch.column(0).slice(lo, hi - lo), *map(pa.array, (words, size, total // np.maximum(size, 1)))]
                yield pa.RecordBatch.from_arrays(columns, names=[id_column, "n_words", "n_features", "weight"])

    return rows.mapInArrow(score, T.StructType([rows.schema[0], *(T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight"))]))


def gumbel_noise(id_column: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate that follows from seed and id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least LEAST_WORDS words by how
    much they resemble the texts of ``target``.

    Returns every row's id, n_features, weight, score and rank: 1 for the
    highest score, ties to the smaller id, null for rows not drawn. Null and
    empty texts have no features and are never drawn; equal texts have equal
    weights but noise of their own. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))
    scored = weigh(docs, gains, id_column, text_column).withColumn("score", F.col("weight") + gumbel_noise(F.col(id_column), seed))
    eligible = F.col("n_words") >= LEAST_WORDS
    scored = materialize(scored.withColumn("_out", ~eligible))
    drawn = scored.filter("not _out").count() * percent // 100
    order = [F.col("_out").asc(), F.col("score").desc(), F.col(id_column).asc()]
    placed = totals_before(scored, [], order, {"_place": F.lit(1).cast("long")})
    return placed.select(id_column, "n_features", "weight", "score", F.when(F.col("_place") < drawn, F.col("_place") + 1).alias("rank"))


def importance_job(spark: SparkSession, tables: str) -> DataFrame:
    """Documents drawn to resemble the benchmark texts."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
