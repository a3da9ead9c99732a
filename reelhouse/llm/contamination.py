"""Training documents that contain benchmark items, also edited ones.

Word n-grams of the items that are rare in the corpus are seeds: a document
that has a seed is compared with the seed's items by Smith-Waterman alignment
of words around it. Only documents with a seed leave the scan. Words are equal
whatever their case and the punctuation attached to them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.arrays import Words, slices, words_of

SEED_WORDS = 3
# Items are held against the corpus in blocks of this many words (seeds take
# about 50 bytes a word), so what each task receives does not grow.
BLOCK_WORDS = 1_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
# Punctuation and symbols among the code points of up to three bytes.
_SIGNS = np.array([unicodedata.category(chr(c))[0] in "PS" for c in range(1 << 16)])


def _folded_words(texts: pa.Array) -> Words:
    """The words of every text in lower case, without the signs at their edges.
    Words of nothing but signs stay, so places count as in the text."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    for sign, plain in (("ß", "ss"), ("ς", "σ")):  # capitals do not tell these apart
        texts = pc.replace_substring(texts, sign, plain)
    words = words_of(texts)
    data = words.data
    sign = _SIGNS[data] & (data < 0x80)
    for least, most, size in ((0xC2, 0xDF, 2), (0xE0, 0xEF, 3)):
        at = np.flatnonzero((data >= least) & (data <= most))
        code = data[at].astype(np.int64) & (0x3F >> (size - 1))
        for k in range(1, size):
            code = code << 6 | data[at + k] & 0x3F
        at = at[_SIGNS[code]]
        for k in range(size):
            sign[at + k] = True
    edged = np.flatnonzero(sign[words.starts] | sign[words.ends - 1])
    inner = np.flatnonzero(~sign)
    lo = np.searchsorted(inner, words.starts[edged])
    hi = np.searchsorted(inner, words.ends[edged])
    edged, lo, hi = edged[hi > lo], lo[hi > lo], hi[hi > lo]
    starts, ends = words.starts.copy(), words.ends.copy()
    starts[edged], ends[edged] = inner[lo], inner[hi - 1] + 1
    return Words(data, starts, ends, words.first)


def _seeds(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of every n-gram; shorter texts are one seed."""
    out = []
    for size in range(1, n + 1):
        grams, first = words.ngrams(size)
        text = np.repeat(np.arange(len(words.counts)), np.diff(first))
        place = np.arange(len(grams)) - first[text]
        keep = (words.counts[text] == size) | (size == n)
        out.append((grams[keep], text[keep], place[keep]))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def align(item: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of one item against many spans (rows of word
    hashes, 0 where a span ends), and the last word of each best alignment."""
    n, width = spans.shape
    above = np.zeros((n, width + 1), dtype=np.int32)
    best, end = np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int64)
    steps = np.arange(width + 1, dtype=np.int32) * -GAP
    for word in item:
        here = np.zeros_like(above)
        here[:, 1:] = np.maximum(above[:, :-1] + np.where(spans == word, MATCH, MISMATCH), above[:, 1:] + GAP)
        np.maximum(here, 0, out=here)
        # Gaps along the span: the best earlier cell less one GAP per step.
        here = np.maximum.accumulate(here + steps, axis=1) - steps
        top = here.argmax(axis=1)
        value = here[np.arange(n), top]
        end = np.where(value > best, top - 1, end)
        best = np.maximum(best, value)
        above = here
    return best, end


def _seed_counts(seeds: np.ndarray, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds), dtype=np.int64)
        for batch in batches:
            texts = batch.column("text")
            for lo, hi in slices(texts):
                words = _folded_words(texts.slice(lo, hi - lo))
                for size in range(1, n + 1):
                    found = np.searchsorted(seeds, grams := words.ngrams(size)[0])
                    found[found == len(seeds)] = 0
                    total += np.bincount(found[seeds[found] == grams], minlength=len(seeds)) if len(seeds) else 0
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seeds[some].view(np.int64)), pa.array(total[some])], names=["seed", "n"])

    return run


class _Items:
    """A block of items with their seeds sorted by hash."""

    def __init__(self, ids: list, texts: list[str], n: int):
        self.ids, self.n = ids, n
        self.words = _folded_words(pa.array(texts, pa.string()))
        hashes, item, place = _seeds(self.words, n)
        order = np.argsort(hashes, kind="stable")
        self.seeds, self.item, self.place = hashes[order], item[order], place[order]

    def keep_rare(self, counts: dict[int, int], rare: int) -> None:
        """Drop seeds found more than ``rare`` times, but leave every item its
        rarer half, so that an item of common words is still found."""
        n = np.fromiter((counts.get(s, 0) for s in self.seeds.view(np.int64).tolist()), np.int64, len(self.seeds))
        order = np.lexsort((n, self.item))
        each = np.bincount(self.item, minlength=len(self.ids))
        within = np.arange(len(order)) - (np.cumsum(each) - each)[self.item[order]]
        keep = np.zeros(len(order), dtype=bool)
        keep[order] = (n[order] <= rare) | (2 * within < each[self.item[order]])
        self.seeds, self.item, self.place = self.seeds[keep], self.item[keep], self.place[keep]

    def matches(self, words: Words) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, share, first and last word) of the best alignment of
        each item with each text that has one of its seeds."""
        sizes = sorted({self.n, *(int(c) for c in self.words.counts if 0 < c < self.n)})
        hits = []
        for size in sizes:
            grams, first = words.ngrams(size)
            lo, hi = np.searchsorted(self.seeds, grams), np.searchsorted(self.seeds, grams, side="right")
            at = np.repeat(np.arange(len(grams)), hi - lo)
            if len(at):
                seed = np.repeat(lo, hi - lo) + np.arange(len(at)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo)
                text = np.searchsorted(first, at, side="right") - 1
                hits.append(np.stack([self.item[seed], text, at - first[text] - self.place[seed]]))
        if not hits:
            return
        # Seeds on nearby diagonals lead to the same span of the text.
        item, text, diagonal = np.concatenate(hits, axis=1)
        length = self.words.counts[item]
        item, text, cell = np.unique(np.stack([item, text, diagonal // np.maximum(length // 2, 1)]), axis=1)
        for i in np.unique(item).tolist():
            mine, size = item == i, int(self.words.counts[i])
            query = self.words.hashes[self.words.first[i] : self.words.first[i + 1]]
            reach = size // 2 + 2
            t = text[mine]
            begin = np.maximum(cell[mine] * max(size // 2, 1) - reach, 0)
            width = size + max(size // 2, 1) + 2 * reach
            step = max(1, 400_000 // width)
            for lo in range(0, len(t), step):
                tt, bb = t[lo : lo + step], begin[lo : lo + step]
                place = bb[:, None] + np.arange(width)[None, :]
                inside = place < words.counts[tt][:, None]
                spans = np.where(inside, words.hashes[np.minimum(words.first[tt][:, None] + place, len(words.hashes) - 1)], 0)
                score, end = align(query, spans)
                for k in np.lexsort((bb, -score, tt)).tolist():
                    yield int(tt[k]), i, float(score[k]) / (MATCH * size), int(bb[k] + end[k])


def _find(shared, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            texts = batch.column("text")
            for lo, hi in slices(texts):
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for text, item, share, last in block.matches(_folded_words(texts.slice(lo, hi - lo))):
                    if share >= threshold and share > best.get((text, item), (0.0, 0))[0]:
                        best[text, item] = share, last
                rows = sorted(best)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array([lo + t for t, _ in rows], pa.int64())), batch.column("key").take(pa.array([lo + t for t, _ in rows], pa.int64())),
                     pa.array([block.ids[i] for _, i in rows], pa.int64()), pa.array([best[r][0] for r in rows], pa.float64()), pa.array([best[r][1] for r in rows], pa.int64())],
                    names=["id", "key", "item_id", "score", "last_word"])

    return run


def _blocks(items: DataFrame, words: int) -> Iterator[list]:
    """The items in blocks of at most ``words`` words (or one item), read
    one at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        n = len(row.text.split())
        if block and size + n > words:
            yield block
            block, size = [], 0
        block.append(row)
        size += n
    if block:
        yield block


def _leaks(docs: DataFrame, items: DataFrame, threshold: float, seed_words: int, rare: float, block_words: int, id_column: str, text_column: str) -> DataFrame:
    spark = docs.sparkSession
    given = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    given = given.withColumn("key", F.md5("text"))
    id_kind = dict(given.dtypes)["id"]
    found = spark.createDataFrame([], f"id {id_kind}, key string, item_id long, score double, last_word long")
    for rows in _blocks(items, block_words):
        block = _Items([r.item_id for r in rows], [r.text for r in rows], seed_words)
        seen = given.select("text").mapInArrow(_seed_counts(np.unique(block.seeds), seed_words), "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
        counts = {r.seed: r.n for r in seen.toLocalIterator()}
        block.keep_rare(counts, max(100, int(rare * sum(counts.values()))))
        found = found.unionByName(given.select("id", "key", "text").mapInArrow(_find(spark.sparkContext.broadcast(block), threshold), found.schema))
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, seed_words: int = SEED_WORDS, rare: float = 0.001,
                       block_words: int = BLOCK_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``benchmark`` has item_id and text. A pair has a seed in common (a
    ``seed_words``-word n-gram of the item; those that make up more than
    ``rare`` of all seed finds are left to the item's rarer half) and an
    alignment that scores at least ``threshold`` of the item's own: 1.0 is an
    exact copy, but for case and punctuation at the edges of words. Columns: the id, item_id, score and last_word (the word of the
    document at which the alignment ends, from 0). A document and item come at
    most once per input row. Null and empty texts on either side match
    nothing. Other columns are ignored. No text is shuffled.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter(F.length(F.trim("text")) > 0).distinct()
    found = _leaks(docs, items, threshold, seed_words, rare, block_words, id_column, text_column)
    return found.select(F.col("id").alias(id_column), "item_id", "score", "last_word")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, seed_words: int = SEED_WORDS, rare: float = 0.001,
                      block_words: int = BLOCK_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, as
    ``find_contamination`` finds them, with all their columns."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter(F.length(F.trim("text")) > 0).distinct()
    found = _leaks(docs, items, threshold, seed_words, rare, block_words, id_column, text_column).select("key").distinct()
    return docs.join(found, F.md5(F.coalesce(docs[text_column].cast("string"), F.lit(""))) == found["key"], "left_anti")


def contamination_job(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain items of the benchmark table."""
    return find_contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
