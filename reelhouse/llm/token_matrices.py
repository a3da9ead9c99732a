"""Token ids as fixed-width matrices, ready to be read by a training loader.

Documents are packed where they are read: a task collects pieces up to a
bounded number of tokens, packs them best-fit-decreasing and returns whole
matrices. Nothing is shuffled, and each window of pieces wastes at most a few
rows, whatever the size of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.arrays import slices
from reelhouse.llm.tokens import SharedTokenizer

END_OF_DOCUMENT = 2
WINDOW_TOKENS = 4_000_000
MATRIX_ROWS = 64


class RoomTree:
    """Open rows by the room left in them: a segment tree over room sizes whose
    nodes count the rows below, so the tightest row that fits is found in
    logarithmic time."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += n
            at >>= 1

    def put(self, row: int, room: int) -> None:
        if room:
            self.rows[room].append(row)
            self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The fullest row with room for ``size``, and its room."""
        at = size + self.leaves
        while not self.count[at]:
            while at & 1:  # a right child: all larger rooms lie beyond its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: Sequence[int], width: int) -> list[list[int]]:
    """Items of every row, longest first. No length may pass ``width``."""
    tree, rows = RoomTree(width), []
    for item in np.argsort(-np.asarray(lengths, dtype=np.int64), kind="stable").tolist():
        size = int(lengths[item])
        row, room = tree.take(size) or (len(rows), width)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        tree.put(row, room - size)
    return rows


def token_matrices(docs: DataFrame, tokenizer_path: str, width: int = 1024, end: int = END_OF_DOCUMENT, window_tokens: int = WINDOW_TOKENS,
                   matrix_rows: int = MATRIX_ROWS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents as packed matrices of token ids, ``end`` after each.

    Documents longer than ``width`` are cut into pieces, nothing is lost. Each
    output row is one matrix: matrix_id (unique), n_rows, token_ids (n_rows x
    width little-endian 32-bit ids; unused places hold ``end``) and, as one list
    per matrix row, doc_ids, pieces (the piece's number in its document),
    segment_ends (cumulative segment lengths, from 0) and position_resets
    (places at which positions start again from 0: every segment's start).
    A null text counts as empty and is the single id ``end``. Null and repeated
    ids are kept. Other columns are ignored. No shuffle.
    """
    shared = SharedTokenizer(docs.sparkSession, tokenizer_path)
    rows = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    lists = T.ArrayType(T.ArrayType(T.IntegerType()))
    schema = T.StructType([
        T.StructField("matrix_id", T.LongType()), T.StructField("n_rows", T.IntegerType()), T.StructField("token_ids", T.BinaryType()),
        T.StructField("doc_ids", T.ArrayType(T.ArrayType(rows.schema[0].dataType))), T.StructField("pieces", lists),
        T.StructField("segment_ends", lists), T.StructField("position_resets", lists),
    ])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, number = shared.counter(), TaskContext.get().partitionId() << 33
        waiting: list[tuple[object, int, np.ndarray]] = []
        kinds, size = None, 0

        def matrices() -> Iterator[pa.RecordBatch]:
            nonlocal number
            packed = best_fit_decreasing([len(ids) for _, _, ids in waiting], width)
            for at in range(0, len(packed), matrix_rows):
                part = packed[at : at + matrix_rows]
                matrix = np.full((len(part), width), end, dtype="<u4")
                ends = []
                for line, items in zip(matrix, part, strict=True):
                    ends.append([0, *np.cumsum([len(waiting[k][2]) for k in items]).tolist()])
                    line[: ends[-1][-1]] = np.concatenate([waiting[k][2] for k in items])
                column = pa.list_(pa.list_(pa.int32()))
                values = [
                    pa.array([number], pa.int64()), pa.array([len(part)], pa.int32()), pa.array([matrix.tobytes()], pa.binary()),
                    pa.array([[[waiting[k][0] for k in items] for items in part]], pa.list_(pa.list_(kinds))),
                    pa.array([[[waiting[k][1] for k in items] for items in part]], column), pa.array([ends], column), pa.array([[e[:-1] for e in ends]], column),
                ]
                number += 1
                yield pa.RecordBatch.from_arrays(values, names=schema.names)

        for batch in batches:
            kinds = batch.column(0).type
            texts = pc.fill_null(batch.column(1), "")
            for lo, hi in slices(texts):
                names = batch.column(0).slice(lo, hi - lo).to_pylist()
                for name, ids in zip(names, counter.ids(texts.slice(lo, hi - lo).to_pylist()), strict=True):
                    ids = np.append(ids, np.uint32(end))
                    waiting += [(name, k, ids[at : at + width]) for k, at in enumerate(range(0, len(ids), width))]
                    size += len(ids)
                if size >= window_tokens:
                    yield from matrices()
                    waiting, size = [], 0
        if waiting:
            yield from matrices()

    return rows.mapInArrow(write, schema)


def token_matrices_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as packed matrices of 1,024 token ids a row."""
    return token_matrices(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
