"""Texts whose word n-gram sets are similar, found by MinHash banding.

Signatures cut into bands bring similar texts together: two texts that agree
in one band are candidates. Band and row counts follow from the similarity and
the wanted recall. Only band hashes are shuffled for this; candidates form
clusters, and inside a cluster every pair is verified on the full n-gram sets,
in blocks of bounded size, without writing pairs out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.arrays import Words, mix, slices, words_of
from reelhouse.operators.components import connected_components, materialize

BLOCK = 128


def choose_bands(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows) that find a pair of exactly ``similarity`` with at least
    ``recall``: of these the one with most rows, which has fewest false
    candidates, within ``most_hashes`` hashes."""
    best = None
    for rows in range(1, most_hashes + 1):
        chance = similarity**rows
        bands = 1 if chance >= 1 else int(np.ceil(np.log1p(-recall) / np.log1p(-chance)))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("no band count within most_hashes reaches this recall")
    return best


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-word windows, and where each text's begin. A
    text of fewer than n words has one: all its words."""
    grams, first = words.ngrams(n)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if not len(short):
        return grams, first
    whole = np.zeros(0, np.uint64)
    for size in range(1, n):
        texts = short[words.counts[short] == size]
        part, begin = words.ngrams(size)
        whole = np.concatenate([whole, part[begin[texts]]])
    order = np.argsort(np.concatenate([short[words.counts[short] == s] for s in range(1, n)]), kind="stable")
    each = np.diff(first)
    each[short] = 1
    return np.insert(grams, first[short], whole[order]), np.concatenate([[0], np.cumsum(each)])


def _signatures(bands: int, rows: int, n: int):
    draw = np.random.default_rng(11)
    factors = draw.integers(1, 1 << 32, bands * rows, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    offsets = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint64).astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for lo, hi in slices(texts, 1 << 19):
                grams, first = shingles(words_of(texts.slice(lo, hi - lo)), n)
                full = np.flatnonzero(np.diff(first))
                codes = (grams >> np.uint64(32)).astype(np.uint32)
                out = np.zeros((bands, len(full)), dtype=np.uint64)
                for b in range(bands if len(full) else 0):
                    band = np.full(len(full), b + 1, dtype=np.uint64)
                    for k in range(b * rows, (b + 1) * rows):
                        least = np.minimum.reduceat(_scattered(codes, factors[k], offsets[k]), first[full])
                        band = mix(band * np.uint64(0x9E3779B97F4A7C15) + least)
                    out[b] = band
                values = pa.array(out.T.reshape(-1).view(np.int64), pa.int64())
                each = pa.array(np.arange(len(full) + 1) * bands, pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(full + lo, pa.int64())), pa.ListArray.from_arrays(each, values)],
                                                 names=["key", "bands"])

    return run


def _scattered(codes: np.ndarray, factor: np.uint32, offset: np.uint32) -> np.ndarray:
    out = codes * factor
    out ^= out >> np.uint32(15)
    out *= factor
    out += offset
    return out


def _links(similarity: float, n: int):
    """For the texts of one pair of blocks: how many documents and texts each
    is linked to, and the smallest text that links within the pair reach."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, block, i, j = (table[c].to_numpy() for c in ("node", "copies", "block", "i", "j"))
        grams, first = [], [0]
        texts = table["text"].combine_chunks()
        for lo, hi in slices(texts):
            part, begin = shingles(words_of(texts.slice(lo, hi - lo)), n)
            for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
                grams.append(np.unique(part[a:b]))
                first.append(first[-1] + len(grams[-1]))
        size, k = np.diff(first).astype(np.float32), len(node)
        code, owner = np.concatenate(grams), np.repeat(np.arange(k), np.diff(first))
        order = np.argsort(code, kind="stable")
        code, owner = code[order], owner[order]
        begins = np.concatenate([[True], code[1:] != code[:-1]])
        column = np.cumsum(begins) - 1
        shared = np.bincount(column)[column] > 1
        owner, column = owner[shared], column[shared]
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
        both = np.zeros((k, k), dtype=np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            lo, hi = np.searchsorted(column, [at, at + 4096])
            has = np.zeros((k, 4096), dtype=np.float32)
            has[owner[lo:hi], column[lo:hi] - at] = 1
            both += has @ has.T
        similar = both >= np.float32(similarity) * (size[:, None] + size[None, :] - both) - 1e-3
        np.fill_diagonal(similar, False)
        if i[0] != j[0]:  # pairs within a block belong to that block's own task
            similar &= block[:, None] != block[None, :]
        least = node.copy()
        while True:
            new = np.minimum(least, np.where(similar, least[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (new == least).all():
                break
            least = new
        return pa.table({"node": node, "linked": least, "documents": similar @ copies, "texts": similar.sum(axis=1).astype(np.int64)})

    return run


def near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.995, block: int = BLOCK, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The near-duplicate class of every document.

    Two texts are linked if the Jaccard similarity of their sets of
    ``words``-word n-grams is at least ``similarity``; a text with fewer words
    has one n-gram, all its words. One row comes back for each input row: the
    id, class_id (the smallest id in the group that links connect), n_links
    (other documents linked to this one, equal texts included) and n_texts
    (different texts linked to it). Texts without words, null ones included,
    are linked to nothing: each is a class of its own. A class whose ids are
    all null has a null class_id. Other columns are ignored.

    Equal texts are merged before banding. A cluster of k different texts is
    verified in (k / ``block``) squared tasks' groups.
    """
    found = _classes(docs, similarity, words, recall, block, id_column, text_column)
    return found.select(F.col("id").alias(id_column), "class_id", "n_links", "n_texts")


def _classes(docs: DataFrame, similarity: float, words: int, recall: float, block: int, id_column: str, text_column: str) -> DataFrame:
    """id, key (digest of the text), class_id, n_links, n_texts and named:
    whether the row is the one that its class is named after."""
    bands, rows = choose_bands(similarity, recall)
    given = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    given = given.withColumn("key", F.unhex(F.md5("text")))
    copies = given.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    signed = given.mapInArrow(_signatures(bands, rows, words), "key binary, bands array<long>").groupBy("key", "bands").agg(F.count(F.lit(1)).alias("seen"))
    texts = materialize(signed.select("key", "bands").withColumn("node", F.monotonically_increasing_id()))
    banded = texts.select("node", F.explode("bands").alias("band"))
    meeting = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    clusters = connected_components(banded.join(meeting, "band").select(F.col("node").alias("u"), F.col("hub").alias("v")))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = clusters.join(sizes, "component").join(texts.select("node", "key"), "node").join(copies, "key")
    members = materialize(members.select("key", "node", "component", "copies", "first_id", F.ceil(F.col("size") / block).cast("int").alias("blocks")))

    # One row per clustered text: its first document's, or any of several
    # equal rows. Keyed by the whole row, copies spread over all tasks.
    row_key = F.xxhash64("id", "key").alias("row")
    chosen = members.select("*", F.xxhash64(F.col("first_id"), F.col("key")).alias("row")).withColumnRenamed("key", "text_key")
    found = given.select("text", "key", row_key).join(chosen, "row").filter(F.col("key") == F.col("text_key"))
    found = found.groupBy("node", "component", "copies", "blocks").agg(F.first("text").alias("text"))
    blocked = found.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = blocked.withColumn("other", other).select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    linked = materialize(pairs.groupBy("component", "i", "j").applyInArrow(_links(similarity, words), "node long, linked long, documents long, texts long"))

    classes = connected_components(linked.filter("node <> linked").select(F.col("node").alias("u"), F.col("linked").alias("v")))
    totals = linked.groupBy("node").agg(F.sum("documents").alias("documents"), F.sum("texts").alias("texts"))
    named = members.join(totals, "node").join(classes.withColumnRenamed("component", "class"), "node", "left").withColumn("class", F.coalesce("class", "node"))
    order = F.struct(F.col("first_id").isNull(), "first_id", "key")
    names = named.groupBy("class").agg(F.min("first_id").alias("class_id"), F.min(order).getField("key").alias("named_key"))
    similar = named.join(names, "class").select("key", "class_id", "named_key", "documents", "texts")
    with_words = texts.select("key", F.lit(True).alias("worded"))
    by_text = copies.join(with_words, "key", "left").join(similar, "key", "left").select(
        "key", F.col("worded").isNotNull().alias("worded"), F.coalesce("named_key", "key").alias("named_key"),
        F.when(F.col("documents").isNull(), F.col("first_id")).otherwise(F.col("class_id")).alias("class_id"),
        (F.coalesce("documents", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("texts", F.lit(0)).alias("n_texts"))
    return given.select("id", "key").join(by_text, "key").select(
        "id", "key", F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.when(F.col("worded"), F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"), F.col("n_texts").cast("long").alias("n_texts"),
        (~F.col("worded") | (F.col("key") == F.col("named_key")) & F.col("id").eqNullSafe(F.col("class_id"))).alias("named"))


def keep_one_per_class(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.995, block: int = BLOCK, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One document of every near-duplicate class, with all columns of
    ``docs``: the one with the smallest id. Texts without words belong to no
    class and stay. Of rows with equal id and text one stays."""

    def row(id_, key):
        return F.md5(F.concat_ws("|", F.coalesce(id_.cast("string"), F.lit("null")), F.hex(key))).alias("_row")

    chosen = _classes(docs, similarity, words, recall, block, id_column, text_column).filter("named").select(row(F.col("id"), F.col("key")))
    key = F.unhex(F.md5(F.coalesce(F.col(text_column).cast("string"), F.lit(""))))
    rows = docs.select(row(F.col(id_column), key), F.struct(*docs.columns).alias("_all"))
    return rows.join(chosen, "_row", "left_semi").groupBy("_row").agg(F.first("_all").alias("_all")).select("_all.*")


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's near-duplicate class and number of links."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
