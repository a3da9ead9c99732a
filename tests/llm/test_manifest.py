import itertools
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import manifest
from reelhouse.llm.manifest import address, fold, leaf_paths, prove_records, record_digest, store_subtree, tree_size


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """(root, siblings of each leaf level by level, places) without stored subtrees."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 16]) for k in range(0, len(levels[-1]), 16)])
    ways = []
    for leaf in range(len(leaves)):
        way = []
        for level in levels[:-1]:
            first = leaf // 16 * 16
            way.append((level[first:leaf], level[leaf + 1 : first + 16]))
            leaf //= 16
        ways.append(way)
    return levels[-1][0], ways


@pytest.mark.parametrize("height", [0, 1, 2, 3])
def test_every_node_has_its_own_place(height):
    places = np.concatenate([address(height, depth, np.arange(16**depth)) for depth in range(height + 1)])
    assert sorted(places.tolist()) == list(range(tree_size(height)))
    assert places[0] == 0


def test_halves_lie_together():
    """Of a tree of height 3 the upper half comes first, then each bottom tree."""
    assert address(3, 1, np.arange(16)).tolist() == list(range(1, 17))
    assert address(3, 2, np.arange(2)).tolist() == [17, 34]
    assert address(3, 3, np.arange(15, 17)).tolist() == [33, 35]


@pytest.mark.parametrize("count, height", [(1, 0), (2, 1), (16, 1), (17, 2), (300, 3), (4096, 3)])
def test_stored_subtree_equals_a_plain_tree(count, height):
    leaves = [digest(str(k)) for k in range(count)]
    root, ways = plain_tree(leaves)
    stored = store_subtree("".join(leaves).encode(), height)
    assert stored[:64].decode() == root
    found, paths = leaf_paths(stored, count, height)
    assert [d.decode() for d in found] == leaves
    assert all(fold(d, p).decode() == root for d, p in zip(found, paths, strict=True))
    assert [p.translate(None, b".,").decode() for p in paths] == ["".join(itertools.chain(*(a + b for a, b in way))) for way in ways]


def test_record_digests_keep_values_apart(spark):
    row = spark.createDataFrame([(7, None, "ä", "")], "a long, b string, c string, d string")
    assert row.select(record_digest("a", "b", "c", "d")).first()[0] == digest("1:7", "-", "2:ä", "0:")


@pytest.mark.parametrize("leaves", [16, 4096])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, leaves):
    """With small subtrees the sources need several levels of them."""
    monkeypatch.setattr(manifest, "LEAVES", leaves)
    monkeypatch.setattr(manifest, "HEIGHT", 1 if leaves == 16 else 3)
    draw = random.Random(2)
    sizes = {None: 3, "": 1, "b": 300, "a": 17, "ä": 16, **{f"s{k}": 2 for k in range(20)}}
    rows = [(i, source) for source, n in sizes.items() for i in draw.sample(range(10_000), n)]
    rows += [(None, "a"), (7, "b"), (7, "b")]
    rows = [(i, source, digest(str(i), str(source)), digest("x") if i and i % 3 == 0 else digest(str(i), str(source))) for i, source in rows]
    draw.shuffle(rows)
    found = prove_records(spark.createDataFrame(rows, "doc_id long, source string, leaf string, received string").withColumn("place", F.lit(1))).collect()
    order = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for s in order}
    roots = {s: plain_tree([r[2] for r in members]) for s, members in trees.items()}
    root, tops = plain_tree([roots[s][0] for s in order])
    expected = []
    for top, s in zip(tops, order, strict=True):
        for r, way in zip(trees[s], roots[s][1], strict=True):
            folded = r[3]
            for left, right in way + top:
                folded = digest(*left, folded, *right)
            siblings = "".join(d for a, b in way + top for d in a + b)
            expected.append((r[0], r[2], roots[s][0], root, digest(siblings), folded, r[2] == r[3]))
    def key(r):
        return r[0] is not None, r[0] or 0, r[4]

    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_empty_and_single_records(spark):
    one = spark.createDataFrame([("k", "s", digest("k"), None)], "doc_id string, source string, leaf string, received string")
    assert prove_records(one.limit(0)).count() == 0
    assert [tuple(r) for r in prove_records(one).collect()] == [("k", *[digest("k")] * 3, digest(""), None, False)]
