import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelhouse.llm.packing import Capacity, pack_documents, plan_packing
from reelhouse.llm.token_counts import count_tokens
from reelhouse.llm.token_matrices import best_fit_decreasing, token_matrices

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    signs = [*"  \n\t\r'strevlmd!?.  　éß1²٣漢a\0\x1c​", "'s", "'re", "'ll", "<|endoftext|>", " '"]
    made = [(k, "".join(draw.choice(signs) for _ in range(draw.randint(0, 40)))) for k in range(400)]
    long = " ".join(draw.choice(["lorem", "ipsum", "dolor", "sit"]) + str(k % 97) for k in range(4000))
    return [*made, (1, None), (2, ""), (None, "no id"), (3, "same"), (3, "same"), (4, long)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, n_tokens string, offset int")


def test_counts_equal_the_tokenizer(docs, rows, tokenizer):
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    got = [tuple(r) for r in count_tokens(docs, PATH, limit=20).collect()]
    assert sorted(got, key=str) == sorted([(*e, e[2] > 20) for e in expected], key=str)


def test_packed_pieces_hold_every_document(docs, rows, tokenizer):
    packed = pack_documents(docs, PATH, Capacity(256)).collect()
    places = defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
    for segments in places.values():
        at = 0
        for offset, length in sorted(segments):
            assert offset == at
            at += length
        assert at <= 256
    assert len(places) <= 1.01 * sum(r.length for r in packed) / 256 + 1
    expected = []
    for i, t in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4")
        cuts = [0, *range(len(ids) % 256 or 256, len(ids), 256), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            expected.append((i, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
    assert sorted([tuple(r)[:5] for r in packed], key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("capacity", [Capacity(64), Capacity(64, rule="dot"), Capacity(64, 4), Capacity(64, 5, 900)])
def test_plan_respects_every_capacity(capacity):
    draw = random.Random(9)
    for _ in range(40):
        counts = {draw.randint(1, 30): draw.randint(1, 200) for _ in range(draw.randint(1, 25))}
        sequences, seen = defaultdict(list), defaultdict(set)
        for run in plan_packing(counts, capacity):
            for k in range(run.count):
                sequences[run.sequence + k].append((run.offset, run.length))
                seen[run.length].add(run.rank + k)
        assert {k: len(v) for k, v in seen.items()} == counts
        for items in sequences.values():
            assert len(items) <= (capacity.documents or 64) and sum(n * n for _, n in items) <= (capacity.attention or 4096)
            assert sum(n for _, n in items) <= 64 and sorted(items)[0][0] == 0


def test_impossible_capacity_raises():
    with pytest.raises(ValueError, match="does not fit"):
        plan_packing({10: 1}, Capacity(64, attention=50))


def test_best_fit_rows_equal_a_linear_search():
    draw = random.Random(2)
    for _ in range(60):
        width = draw.randint(1, 70)
        lengths = [draw.randint(1, width) for _ in range(draw.randint(0, 80))]
        rooms = []
        for n in sorted(lengths, reverse=True):
            fitting = [(room, k) for k, room in enumerate(rooms) if room >= n]
            if fitting:
                rooms[min(fitting)[1]] -= n
            else:
                rooms.append(width - n)
        rows = best_fit_decreasing(lengths, width)
        assert len(rows) == len(rooms)
        assert sorted(k for row in rows for k in row) == list(range(len(lengths)))
        assert all(sum(lengths[k] for k in row) <= width for row in rows)


def test_matrices_give_back_every_document(docs, rows, tokenizer):
    found = defaultdict(dict)
    copies = defaultdict(int)
    for m in token_matrices(docs.filter("doc_id >= 4"), PATH, width=128, matrix_rows=3).collect():
        matrix = np.frombuffer(m.token_ids, dtype="<u4").reshape(m.n_rows, 128)
        for line, names, pieces, ends, resets in zip(matrix, m.doc_ids, m.pieces, m.segment_ends, m.position_resets, strict=True):
            assert resets == ends[:-1] and (line[ends[-1] :] == 2).all()
            for name, piece, a, b in zip(names, pieces, ends, ends[1:], strict=False):
                found[name].setdefault(piece, []).append(line[a:b].tolist())
                copies[name] += piece == 0
    expected = defaultdict(list)
    for i, t in rows:
        if i is not None and i >= 4:
            expected[i].append([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
    assert copies == {i: len(v) for i, v in expected.items()}
    for i, texts in expected.items():
        if len(texts) == 1:
            assert sum((found[i][k][0] for k in sorted(found[i])), []) == texts[0]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert count_tokens(none, PATH).count() == pack_documents(none, PATH).count() == token_matrices(none, PATH).count() == 0
