import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa

from reelhouse.llm.importance import resample, text_features


def by_hand(text):
    """Words and the buckets of all features, one at a time."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:], strict=False)]]


def texts():
    """Made-up texts, odd ones among them."""
    draw = random.Random(4)
    vocabulary = ["River", "ice", "été", "ÉTÉ", "x9", "don't", "a", "B", "Ⅷ", "水", "naïve", "wx\x00yz", "tail\x7f"]
    made = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 60))) for _ in range(300)]
    return [*made, made[0], made[0], None, "", " \n ", "\x00", "word", "İstanbul İ" * 12, "a " * 5000]


def test_features_equal_a_search_by_hand():
    rows = texts()
    words, owner, buckets = text_features(pa.array(["before", *rows, "after"]).slice(1, len(rows)))
    for k, text in enumerate(rows):
        expected = by_hand(text)
        assert words[k] == len(expected[0])
        assert sorted(buckets[owner == k].tolist()) == sorted(expected[1])


def test_draw_equals_a_plain_version(spark):
    rows, target = list(enumerate(texts())), ["river ice ice", None, "naïve 水 river"]
    found = resample(
        spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, rank int, _place int").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
    )
    s, t = (Counter(b for text in every for b in by_hand(text)[1]) for every in ([x for _, x in rows], target))

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))

    expected = {}
    for i, text in rows:
        words, features = by_hand(text)
        weight = sum(map(gain, features)) // len(features) if features else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)
    eligible = sorted((-e[2], i) for i, e in expected.items() if e[3] >= 20)
    ranks = {i: k for k, (_, i) in enumerate(eligible[: len(eligible) * 25 // 100], 1)}
    assert sorted(tuple(r) for r in found.collect()) == sorted(((i, *e[:3], ranks.get(i)) for i, e in expected.items()), key=lambda r: r[0])
    assert found.dtypes == [("doc_id", "bigint"), *((n, "bigint") for n in ("n_features", "weight", "score", "rank"))]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 30), (None, "word " * 30)], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).count() == 2
