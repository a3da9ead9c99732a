"""A quality classifier learnt from trusted good texts and unlabelled ones.

Positive-unlabelled learning: known good documents and a sample of unlabelled
web text, with an estimate of the share of good text in it, give an unbiased
estimate of the classification risk, held non-negative so that a flexible
model does not fit the unlabelled texts as bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.arrays import mix, slices, words_of

SAMPLE = 20_000
KNOTS = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
ACCEPT = 0.3
PRIOR_STEPS = 1000

_MARKS = {"symbol": "#*$%&<>{}[]\\^~=_@+", "bar": "|", "loud": "!?", "stop": ".,;:", "digit": "0123456789"}
_TABLES = {name: np.isin(np.arange(256), list(signs.encode())) for name, signs in _MARKS.items()}
_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_LOWER = np.isin(np.arange(256), np.arange(0x61, 0x7B))


def features(texts: pa.Array) -> np.ndarray:
    """One row of shape measures for each text: sizes, shares of kinds of
    signs, capitals, and repetition. Empty texts are all zeros."""
    words = words_of(texts)
    n, data = len(words.counts), words.data
    text = np.repeat(np.arange(n), words.counts)
    count = np.maximum(words.counts, 1).astype(float)
    sizes = (words.ends - words.starts).astype(float)
    total = np.maximum(np.bincount(text, sizes, n), 1)

    def in_words(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[words.ends] - sums[words.starts]

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text, in_words(flags), n) / total

    # Capitals of Latin-1 letters are the bytes C3 80 to C3 9E.
    accent = np.concatenate([[False], data[:-1] == 0xC3]) if len(data) else np.zeros(0, bool)
    upper = in_words(_UPPER[data] | accent & (data >= 0x80) & (data <= 0x9E))
    lower = in_words(_LOWER[data] | accent & (data >= 0x9F))
    letters = np.maximum(np.bincount(text, upper + lower, n), 1)
    shouted = np.bincount(text, (upper > 1) & (lower == 0), n) / count

    def repeated(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        again = pd.Series(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))).duplicated().to_numpy()
        return np.bincount(owner, again, n) / np.maximum(np.bincount(owner, minlength=n), 1)

    grams, first = words.ngrams(3)
    same = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])]) if len(text) else np.zeros(0, bool)
    return np.stack(
        [
            np.log1p(words.counts), np.log1p(total / count) * (words.counts > 0), *(np.sqrt(share(table[data])) for table in _TABLES.values()),
            np.sqrt(np.bincount(text, upper, n) / letters), np.sqrt(shouted), letters / total * (words.counts > 0),
            np.sqrt(np.bincount(text, same, n) / count), np.sqrt(repeated(words.hashes, text) / np.log1p(count)),
            np.sqrt(repeated(grams, np.repeat(np.arange(n), np.diff(first)))),
            np.bincount(text, sizes == 1, n) / count,
        ],
        axis=1,
    )


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores of good texts
    not trained on and counts of unlabelled scores in equal steps from 0 to 1: at
    any threshold the unlabelled texts above it are at least that share times the
    good ones above it. The least such ratio counts, allowing for the error of
    small tops."""
    n = unlabelled.sum()
    if not len(good) or not n:
        return 0.5
    steps = np.histogram(good, bins=len(unlabelled), range=(0, 1))[0]
    above_good, above = (np.cumsum(counts[::-1])[::-1] / counts.sum() for counts in (steps, unlabelled))
    slack = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + n**-0.5)
    best = np.argmin((above + slack) / np.maximum(above_good, 1e-9))
    return float(np.clip(above[best] / above_good[best], 0.05, 0.98))


@dataclass
class QualityModel:
    """A logistic model on piecewise linear functions of each measure."""

    centre: np.ndarray
    spread: np.ndarray
    knots: np.ndarray
    weights: np.ndarray
    prior: float

    def _basis(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.centre) / self.spread, -8, 8)
        hinges = np.maximum(x[:, :, None] - self.knots[None], 0).reshape(len(x), self.knots.size)
        return np.concatenate([np.ones((len(x), 1)), x, hinges], axis=1, dtype=np.float32)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality of each row of measures."""
        return 1 / (1 + np.exp(-np.clip(self._basis(rows) @ self.weights, -30, 30)))


def _descend(model: QualityModel, good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int) -> None:
    """Adam on the non-negative risk with the given prior, or (None) on the
    plain risk of telling the two samples apart."""
    a, b = model._basis(good), model._basis(unlabelled)
    w, m, v = model.weights, np.zeros_like(model.weights), np.zeros_like(model.weights)

    def sigmoid(z):
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    for step in range(1, steps + 1):
        pa_, pb = sigmoid(a @ w), sigmoid(b @ w)
        as_good, as_bad, rest = a.T @ (pa_ - 1) / len(a), a.T @ pa_ / len(a), b.T @ pb / len(b)
        if prior is None:
            slope = as_good + rest
        else:
            bad_risk = -np.log(1 - pb + 1e-13).mean() + prior * np.log(1 - pa_ + 1e-13).mean()
            slope = prior * as_good + rest - prior * as_bad if bad_risk >= 0 else prior * as_bad - rest
        slope = slope + 1e-4 * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.weights = w


def fit_quality(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 400) -> QualityModel:
    """Fit on measures of good and of unlabelled texts. ``prior`` is the share of
    good texts among the unlabelled; without one the model only learns to tell the
    two apart. Without good texts every score is 0.5."""
    every = np.concatenate([good, unlabelled])
    width = every.shape[1]
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1 + 2 * width), 0.5)
    centre, spread = every.mean(axis=0), every.std(axis=0) + 1e-6
    knots = np.quantile((every - centre) / spread, KNOTS, axis=0).T
    model = QualityModel(centre, spread, knots, np.zeros(1 + width * (1 + len(KNOTS))), prior or 0.5)
    _descend(model, good, unlabelled, prior, steps)
    return model


def held_out(id_column: str) -> Column:
    """A fifth of all ids, chosen by checksum, never used for training."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Fit on at most ``sample`` documents labelled good (quality 1) and as
    many of all documents, both chosen by a hash of their id, none held out.
    Only labels of good documents are used. The share of good texts is estimated
    from the scores of all documents that are not held out. Spark's driver receives
    the samples' measures, 14 numbers a document, and PRIOR_STEPS counts."""
    key = F.col(id_column)

    def some(ids: DataFrame) -> DataFrame:
        ids = ids.filter(~held_out(id_column)).select(key.alias("_id")).dropna().distinct()
        return ids.orderBy(F.xxhash64("_id"), "_id").limit(sample)

    good = some(labels.filter("quality = 1")).withColumn("_good", F.lit(True))
    chosen = good.unionByName(some(docs).withColumn("_good", F.lit(False)))
    chosen = chosen.groupBy("_id").agg(F.max("_good").alias("_good"), F.min("_good").alias("_only_good"))
    # At most 2 * sample ids: a proven bound for the broadcast.
    rows = docs.select(key.alias("_id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(chosen), "_id").select("_id", "_good", "_only_good", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(features(part.column("text")).tolist(), pa.list_(pa.float64()))],
                                                 names=["_id", "_good", "_only_good", "measures"])

    schema = T.StructType([*rows.schema.fields[:3], T.StructField("measures", T.ArrayType(T.DoubleType()))])
    found = rows.mapInArrow(measure, schema).dropDuplicates(["_id"]).toArrow()
    width = len(features(pa.array([""]))[0])
    values = found["measures"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    good, only = (found[c].to_numpy().astype(bool) for c in ("_good", "_only_good"))
    # A fixed order whatever order the rows came in, not that of any measure.
    order = np.argsort(mix(values.view(np.uint64).sum(axis=1)), kind="stable")
    trusted, unlabelled = values[order][good[order]], values[order][~only[order]]
    first = fit_quality(trusted[::2], unlabelled[::2], None, steps=200)
    counts = count_scores(docs.filter(~held_out(id_column)), first, text_column)
    return fit_quality(trusted, unlabelled, estimate_prior(first.scores(trusted[1::2]), counts))


def count_scores(docs: DataFrame, model: QualityModel, text_column: str = "text") -> np.ndarray:
    """How many documents score in each of PRIOR_STEPS equal steps from 0 to 1."""
    scored = score_quality(docs.select(F.col(text_column).cast("string").alias("text")), model)
    found = scored.groupBy(F.least(F.floor(F.col("score") * PRIOR_STEPS), F.lit(PRIOR_STEPS - 1)).alias("step")).count().collect()
    out = np.zeros(PRIOR_STEPS, dtype=np.int64)
    for row in found:
        out[row["step"]] = row["count"]
    return out


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 for every row. A null text
    counts as empty. A column named like the score is replaced. No shuffle."""
    docs = docs.drop(score_column)
    at, names = docs.columns.index(text_column), [*docs.columns, score_column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            found = [model.scores(features(texts.slice(lo, hi - lo))) for lo, hi in slices(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found) if found else [], pa.float64())], names=names)

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(score_column, T.DoubleType())]))


def classify_quality(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on ``labels`` and score every document: the id, held_out, score
    and predicted (1 from a score of ``accept``). One row for each input row;
    other columns are ignored."""
    model = train_quality_model(docs, labels, id_column=id_column, text_column=text_column)
    scored = score_quality(docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text")), model)
    return scored.select(id_column, held_out(id_column).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``accept``, as they are."""
    model = train_quality_model(docs, labels, id_column=id_column, text_column=text_column)
    score = "_score"
    while score in docs.columns:
        score += "_"
    return score_quality(docs, model, text_column, score).filter(F.col(score) >= accept).drop(score)


def quality_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document."""
    return classify_quality(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
