import random

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.fingerprints import as_text, hash_of, hashes_of, likeness, position_of, winnow


def marks(spark, texts, **sizes):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", winnow("text", **sizes).alias("m"))
    rows = rows.select("i", F.transform("m", lambda m: F.struct(position_of(m), hash_of(m))).alias("m"))
    return [[tuple(m) for m in r.m] for r in sorted(rows.collect())]


def test_minima_equal_a_search_by_hand(spark):
    """Window minima of the single hashes, which a window of one gives."""
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcde", k=draw.randint(0, 80))) for _ in range(150)] + ["x " * 50, None, "", " \n\t ", "one", "one two three four five"]
    for size in (1, 2, 6, 7):
        for every, found in zip(marks(spark, texts, window=1), marks(spark, texts, window=size), strict=True):
            expected = set()
            for at in range(max(len(every) - size + 1, min(len(every), 1))):
                least = min(h for _, h in every[at : at + size])
                expected.add(max((p, h) for p, h in every[at : at + size] if h == least))
            assert found == sorted(expected)


def test_runs_are_hashed_by_their_words(spark):
    text = "a b c d e f a b c d e"
    found = marks(spark, [text, "A\tb  c\nd e f a b c d e ", "a b c d", "a b c", "日本語の文です"], window=1)
    assert [p for p, _ in found[0]] == list(range(7)) and found[0][0][1] == found[0][6][1] and len({h for _, h in found[0]}) == 6
    assert found[1] == found[0]
    assert len(found[2]) == len(found[3]) == 1 and found[2] != found[3]
    assert len(found[4]) == 3


def test_ten_shared_words_are_always_found(spark):
    draw = random.Random(8)
    pairs = []
    for k in range(200):
        shared = [f"s{draw.randrange(99)}" for _ in range(10)]
        a, b = ([f"{side}{draw.randrange(999)}" for _ in range(draw.randint(0, 40))] for side in "ab")
        pairs.append((k, " ".join([*a, *shared, *a[::-1]]), " ".join([*b[:7], *shared, *b[7:]])))
    rows = spark.createDataFrame(pairs, "i int, a string, b string").select(likeness(hashes_of(winnow("a")), hashes_of(winnow("b"))).alias("near"))
    assert all(0 < r.near <= 1 for r in rows.collect())


@pytest.mark.parametrize("a, b, near", [("", None, 1.0), ("", "x", 0.0), ("one two", "one  TWO", 1.0), ("one", "two", 0.0)])
def test_likeness_of_small_texts(spark, a, b, near):
    rows = spark.createDataFrame([(a, b)], "a string, b string")
    assert rows.select(likeness(hashes_of(winnow("a")), hashes_of(winnow("b")))).first()[0] == near


def test_text_form_and_plan(spark):
    rows = spark.createDataFrame([("one two",), ("",)], "text string").select(as_text(winnow("text")).alias("t"))
    first, second = (r.t for r in rows.collect())
    assert first.startswith("0:") and " " not in first and second == ""
    assert "Python" not in rows._jdf.queryExecution().toString()
