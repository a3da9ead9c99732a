"""Removal of word passages that occur more than once in a corpus.

Windows of consecutive words are counted without sending each one: windows
that share a minimiser (the smallest hash of the short n-grams inside) travel
together as one packed string to the bucket of that minimiser. Equal windows
have equal minimisers, so sorting the windows inside a bucket finds every
repeat, and a minimiser that occurs once in the corpus need not travel at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.arrays import Words, mix, slices, words_of

MINIMISER_WORDS = 8
# Minimisers with more packed strings than this are not handled by one task:
# their windows are counted one by one, with partial counts before the shuffle.
CROWDED = 8_000


def _sliding_least(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least of every ``width`` consecutive values and its first place."""
    place, size = np.arange(len(values)), 1

    def halves(step):
        take = values[step:] < values[:-step]
        return np.where(take, values[step:], values[:-step]), np.where(take, place[step:], place[:-step])

    while size * 2 <= width:
        values, place = halves(size)
        size *= 2
    return halves(width - size) if size < width else (values, place)


def packed_runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one minimiser: text, first word
    within the text, number of windows, minimiser, and how many places in the
    run hold that minimiser (two or more: the run may repeat a window)."""
    short = min(MINIMISER_WORDS, window)
    inside = np.repeat(np.arange(len(words.counts)), np.maximum(words.counts - window + 1, 0))
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    first = np.concatenate([[0], np.cumsum(np.maximum(words.counts - window + 1, 0))])
    at = np.arange(len(inside)) - first[inside] + words.first[inside]
    grams = words.rolling(short)
    least, place = _sliding_least(grams, window - short + 1)
    least, place = least[at], place[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    begin = np.flatnonzero(new)
    moved = np.concatenate([[1], place[1:] != place[:-1]]).astype(np.int64)
    moved[begin] = 1
    text = inside[begin]
    return text, at[begin] - words.first[text], np.diff(np.append(begin, len(at))), least[begin], np.add.reduceat(moved, begin)


def _ids(batch: pa.RecordBatch, column: str, rows: np.ndarray) -> pa.Array:
    return batch.column(column).take(pa.array(rows, pa.int64()))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64())


def _minimisers(window: int):
    """(minimiser, places): partial sums over each slice of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for lo, hi in slices(texts):
                _, _, _, least, places = packed_runs(words_of(texts.slice(lo, hi - lo)), window)
                values, code = np.unique(least, return_inverse=True)
                runs, total = np.bincount(code, minlength=len(values)), np.bincount(code, places, len(values))
                yield pa.RecordBatch.from_arrays([_signed(values), pa.array(runs, pa.int64()), pa.array(total.astype(np.int64))], names=["m", "runs", "places"])

    return run


def _runs(window: int):
    """(minimiser, key, first word, windows) of every run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for lo, hi in slices(texts):
                text, start, size, least, _ = packed_runs(words_of(texts.slice(lo, hi - lo)), window)
                yield pa.RecordBatch.from_arrays([_signed(least), _ids(batch, "key", text + lo), pa.array(start, pa.int32()), pa.array(size, pa.int32())],
                                                 names=["m", "key", "start", "size"])

    return run


def _pack(window: int):
    """The words of each listed run of a text as one packed string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column("text"), batch.column("runs")
            for lo, hi in slices(texts):
                words, listed = words_of(texts.slice(lo, hi - lo)), lists.slice(lo, hi - lo)
                each = np.diff(np.asarray(listed.offsets))
                m, start, size = (listed.flatten().field(c).to_numpy() for c in ("m", "start", "size"))
                text = np.repeat(np.arange(hi - lo), each)
                begin = words.first[text] + start
                packed = [words.text(a, b) for a, b in zip(begin.tolist(), (begin + size + window - 1).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(m, pa.int64()), _ids(batch, "key", text + lo), pa.array(start, pa.int32()), pa.array(packed, pa.binary())],
                                                 names=["m", "key", "start", "packed"])

    return run


def _ranges(keys: pa.Array, starts: np.ndarray, windows: np.ndarray, rows: np.ndarray, window: int) -> pa.RecordBatch:
    """Word ranges covered by repeated windows; rows and windows ascend."""
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (windows[1:] - windows[:-1] > window)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(rows))[: len(begin)] - 1
    lo = starts[rows[begin]] + windows[begin]
    hi = starts[rows[last]] + windows[last] + window
    return pa.RecordBatch.from_arrays([keys.take(pa.array(rows[begin], pa.int64())), pa.array(lo, pa.int32()), pa.array(hi, pa.int32())], names=["key", "lo", "hi"])


def _sort_buckets(window: int):
    """Reads packed strings in the order of their minimisers and returns the
    word ranges of windows found twice or more. Holds one minimiser's strings
    at a time beside the current batch."""

    def repeated(rows: pa.Table) -> pa.RecordBatch:
        words = words_of(rows["packed"].combine_chunks().cast(pa.string(), safe=False))
        hashes, first = words.ngrams(window)
        row = np.repeat(np.arange(rows.num_rows), np.diff(first))
        place = np.arange(len(row)) - first[row]
        bucket = mix(rows["m"].to_numpy().view(np.uint64))[row]
        order = np.argsort(hashes ^ bucket, kind="stable")
        sorted_ = (hashes ^ bucket)[order]
        same = np.zeros(len(order) + 1, dtype=bool)
        same[1:-1] = sorted_[1:] == sorted_[:-1]
        found = np.sort(order[same[1:] | same[:-1]]) if len(order) else order
        return _ranges(rows["key"].combine_chunks(), rows["start"].to_numpy(), place[found], row[found], window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            m = batch.column("m").to_numpy()
            for lo, hi in slices(batch.column("packed")):
                change = np.flatnonzero(m[lo:hi] != m[hi - 1])
                if waiting and waiting[-1].column("m")[-1].as_py() != m[lo] or len(change):
                    cut = lo + (int(change[-1]) + 1 if len(change) else 0)
                    done = [*waiting, batch.slice(lo, cut - lo)]
                    yield repeated(pa.Table.from_batches(done))
                    waiting, lo = [], cut
                waiting.append(batch.slice(lo, hi - lo))
        if waiting:
            yield repeated(pa.Table.from_batches(waiting))

    return run


def _single_windows(window: int):
    """Every window of the packed strings as a digest of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("packed")
            for lo, hi in slices(packed):
                words = words_of(packed.slice(lo, hi - lo).cast(pa.string(), safe=False))
                hashes, first = words.ngrams(window)
                row = np.repeat(np.arange(hi - lo), np.diff(first))
                start = batch.column("start").to_numpy()[lo + row] + np.arange(len(row)) - first[row]
                other = mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) ^ words.ngrams(window - 1)[0][np.arange(len(row)) + row] if window > 1 else hashes
                yield pa.RecordBatch.from_arrays([_signed(hashes), _signed(other), _ids(batch, "key", row + lo), pa.array(start, pa.int32())],
                                                 names=["h1", "h2", "key", "lo"])

    return run


def _cut(window: int):
    """Each text without the words of its listed ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, copies, lists = batch.column("text"), batch.column("copies").to_numpy(), batch.column("ranges")
            n_words, n_removed, kept = [], [], []
            for lo, hi in slices(texts):
                words, listed = words_of(texts.slice(lo, hi - lo)), lists.slice(lo, hi - lo)
                text = np.repeat(np.arange(hi - lo), np.diff(np.asarray(listed.offsets)) if len(listed.flatten()) else 0)
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(change, words.first[text] + listed.flatten().field("lo").to_numpy(), 1)
                np.add.at(change, words.first[text] + listed.flatten().field("hi").to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                gone |= np.repeat((copies[lo:hi] > 1) & (words.counts >= window), words.counts)
                stay = np.flatnonzero(~gone)
                bounds = np.searchsorted(stay, words.first)
                spans = list(zip(words.starts[stay].tolist(), words.ends[stay].tolist(), strict=True))
                raw = words.data.tobytes()
                kept += [b" ".join([raw[a:b] for a, b in spans[i:j]]) for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                n_words.append(words.counts)
                n_removed.append(words.counts - np.diff(bounds))
            join = (lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), join(n_words), join(n_removed), pa.array(kept, pa.binary()).cast(pa.string(), safe=False)],
                                             names=["key", "n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text", crowded: int = CROWDED,
                             digest: bool = False) -> DataFrame:
    """Every text without the words that repeated windows cover.

    A window is ``window`` consecutive words of one text. It repeats if the
    same words also start anywhere else, in this or another row. One row comes
    back for each input row: the id, n_words, n_removed and kept_text (the
    words left, joined by one space), or kept_sha256 with ``digest``. Repeated
    rows count as copies of each other. A null text has no words; texts shorter
    than the window keep all. Other columns are ignored.

    Equal texts are merged first, so large groups of copies cost one text.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.unhex(F.md5("text")))
    texts = rows.groupBy("key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    counts = texts.mapInArrow(_minimisers(window), "m long, runs long, places long").groupBy("m").agg(F.sum("runs").alias("runs"), F.sum("places").alias("places"))
    shared = counts.filter("places > 1").select("m", (F.col("runs") > crowded).alias("crowded"))
    runs = texts.mapInArrow(_runs(window), "m long, key binary, start int, size int").join(shared, "m")

    def packed(which: str) -> DataFrame:
        listed = runs.filter(which).groupBy("key").agg(F.collect_list(F.struct("m", "start", "size")).alias("runs"))
        return texts.join(listed, "key").mapInArrow(_pack(window), "m long, key binary, start int, packed binary")

    ranges = "key binary, lo int, hi int"
    ordinary = packed("not crowded").repartition("m").sortWithinPartitions("m").mapInArrow(_sort_buckets(window), ranges)
    singles = packed("crowded").mapInArrow(_single_windows(window), "h1 long, h2 long, key binary, lo int")
    repeats = singles.groupBy("h1", "h2").count().filter("count > 1")
    common = singles.join(repeats, ["h1", "h2"], "left_semi").select("key", "lo", (F.col("lo") + window).alias("hi"))
    found = ordinary.unionByName(common).groupBy("key").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges"))
    none = F.array().cast("array<struct<lo:int,hi:int>>")
    cut = texts.join(found, "key", "left").withColumn("ranges", F.coalesce("ranges", none)).mapInArrow(
        _cut(window), "key binary, n_words long, n_removed long, kept string")
    kept = F.sha2("kept", 256).alias("kept_sha256") if digest else F.col("kept").alias("kept_text")
    return rows.select("id", "key").join(cut.select("key", "n_words", "n_removed", kept), "key").drop("key").withColumnRenamed("id", id_column)


def repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, those in repeated passages, and the rest's hash."""
    return remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"), digest=True)
