"""Packing token sequences into training sequences of a fixed length.

Vector best-fit: every open sequence has a residual capacity in tokens,
documents and attention cost, and an item goes to the sequence that it fills
best among those where it fits in all three. Items of one length are
interchangeable, so the plan is made for counts of lengths, longest first; its
size depends on the sequence length, not on the number of documents. Spark
then gives every item its rank within its length and looks up its place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.arrays import slices
from reelhouse.llm.tokens import SharedTokenizer
from reelhouse.operators.components import materialize

END_OF_DOCUMENT = 2
# Ranks within a length are counted in this many shares, so that a length
# that a large part of all items has is not ranked by one task.
SHARES = 64


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds. Attention cost is the sum of squared item
    lengths (attention within documents). None: no limit of that kind."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    rule: str = "norm"


@dataclass(frozen=True)
class Run:
    """Items ``rank`` to ``rank + count - 1`` of one length go to sequences
    ``sequence`` on, one each, at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def _best_first(states: list[tuple[int, int, int]], length: int, scale: np.ndarray, rule: str) -> list[tuple[int, int, int]]:
    """Residual capacities, tightest first: by the weighted norm of what the
    item would leave, or by the weighted dot-product of item and residual."""
    if not states:
        return []
    room, item = np.array(states, dtype=float), np.array([length, 1, length * length], dtype=float)
    score = (((room - item) ** 2) * scale).sum(axis=1) if rule == "norm" else (room * item * scale).sum(axis=1)
    return [states[k] for k in np.lexsort((room[:, 0], score)).tolist()]


def plan_packing(counts: dict[int, int], capacity: Capacity) -> list[Run]:
    """Places for ``counts[length]`` items of every length.

    Residual documents and attention are cut to what the residual tokens can
    use at most, so limits that cannot bind do not split equal sequences.
    """
    full = (
        capacity.tokens,
        capacity.documents if capacity.documents is not None else capacity.tokens,
        capacity.attention if capacity.attention is not None else capacity.tokens**2,
    )
    if min(full) < 1:
        raise ValueError("capacities must be positive")
    scale = np.array(capacity.weights) / np.array(full, dtype=float) ** 2

    def left(state, length, n=1):
        t = state[0] - n * length
        return t, min(state[1] - n, t), min(state[2] - n * length * length, t * t)

    def fits(state, length):
        return min(state[0] // length, state[1], state[2] // (length * length))

    open_: dict[tuple[int, int, int], list[tuple[int, int]]] = {}

    def keep(state, first, size):
        if min(state) > 0:
            open_.setdefault(state, []).append((first, size))

    empty = left(full, 0, 0)
    runs: list[Run] = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        remaining, rank = counts[length], 0
        if remaining and not fits(empty, length):
            raise ValueError(f"an item of {length} tokens does not fit an empty sequence")
        for state in [*_best_first([s for s in open_ if fits(s, length)], length, scale, capacity.rule), None]:
            room = state or empty
            each = fits(room, length)
            while remaining and (state is None or open_.get(state)):
                if state is None:
                    first, size = sequences, -(-remaining // each)
                    sequences += size
                else:
                    first, size = open_[state].pop()
                whole = min(size, remaining // each)
                for n, copies in ((whole, each), (min(1, size - whole), remaining - whole * each)):
                    if n and copies:
                        for k in range(copies):
                            runs.append(Run(length, rank, n, first, capacity.tokens - room[0] + k * length))
                            rank += n
                        remaining -= n * copies
                        keep(left(room, length, copies), first, n)
                        first, size = first + n, size - n
                if size:
                    keep(room, first, size)
            if state is not None and not open_[state]:
                del open_[state]
    return runs


def pieces_of(docs: DataFrame, tokenizer_path: str, tokens: int = 1024, end: int = END_OF_DOCUMENT, id_column: str = "doc_id",
              text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Every text as pieces of at most ``tokens`` token ids, ``end`` appended.

    Only longer documents are cut; of these all pieces but the first are full.
    Columns: the id, piece, start, length, ids_crc32 (of the little-endian
    32-bit ids) and, ``with_ids``, ids. A null text counts as empty and is the
    single id ``end``. Other columns are ignored. No shuffle.
    """
    shared = SharedTokenizer(docs.sparkSession, tokenizer_path)
    rows = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    names = ["piece", "start", "length", "ids_crc32", "ids"][: 5 if with_ids else 4]
    kinds = [T.IntegerType(), T.LongType(), T.LongType(), T.LongType(), T.ArrayType(T.IntegerType())]
    schema = T.StructType([rows.schema[0]] + [T.StructField(n, k) for n, k in zip(names, kinds, strict=False)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.counter()
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for lo, hi in slices(texts):
                row, out = [], [[] for _ in names]
                for i, ids in enumerate(counter.ids(texts.slice(lo, hi - lo).to_pylist())):
                    ids = np.append(ids, np.uint32(end)).astype("<u4")
                    at, stop = 0, len(ids) % tokens or min(tokens, len(ids))
                    for piece in range(-(-len(ids) // tokens)):
                        part = ids[at:stop]
                        row.append(lo + i)
                        for column, value in zip(out, (piece, at, len(part), zlib.crc32(part.tobytes()), part), strict=False):
                            column.append(value)
                        at, stop = stop, stop + tokens
                arrays = [pa.array(c, k) for c, k in zip(out, [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *arrays], names=schema.names)

    return rows.mapInArrow(cut, schema)


def pack(items: DataFrame, capacity: Capacity = Capacity(), length_column: str = "length") -> DataFrame:
    """``items`` with sequence_id and offset: their places in sequences.

    Lengths must lie between 1 and ``capacity.tokens``. Columns of ``items``
    named sequence_id, offset, _share or _rank are replaced. Items that are
    equal in all columns get places of their own. ``items`` is computed once.
    The driver only sees the number of items per length and share.
    """
    spark = items.sparkSession
    plain = [c for c in items.columns if c not in ("sequence_id", "offset", "_share", "_rank")]
    items = materialize(items.select(*plain).withColumn("_share", F.pmod(F.xxhash64(*plain), F.lit(SHARES)).cast("int")))
    sizes: dict[int, np.ndarray] = {}
    for length, share, n in items.groupBy(length_column, "_share").count().collect():
        sizes.setdefault(length, np.zeros(SHARES, dtype=np.int64))[share] = n
    runs = plan_packing({k: int(v.sum()) for k, v in sizes.items()}, capacity)
    lengths = np.array(sorted(sizes), dtype=np.int64)
    before = np.array([np.cumsum(sizes[k]) - sizes[k] for k in lengths.tolist()]).reshape(-1, SHARES)
    table = np.array(sorted((r.length, r.rank, r.sequence, r.offset) for r in runs), dtype=np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast((lengths, before, table))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, before, table = shared.value
        key = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, share, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (length_column, "_share", "_rank"))
            rank = rank - 1 + before[np.searchsorted(lengths, length), share]
            run = np.searchsorted(key, length << 48 | rank, side="right") - 1
            columns = [batch.column(c) for c in plain]
            places = [pa.array(table[run, 2] + rank - table[run, 1], pa.int64()), pa.array(table[run, 3], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + places, names=[*plain, "sequence_id", "offset"])

    order = Window.partitionBy(length_column, "_share").orderBy(*plain)
    schema = T.StructType([items.schema[c] for c in plain] + [T.StructField(c, T.LongType()) for c in ("sequence_id", "offset")])
    return items.withColumn("_rank", F.row_number().over(order).cast("long")).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: Capacity = Capacity()) -> DataFrame:
    """All documents as pieces with their places in packed sequences."""
    return pack(pieces_of(docs, tokenizer_path, capacity.tokens), capacity)


def packing_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
