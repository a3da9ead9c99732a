import hashlib
import random
import re
from collections import Counter

import pytest

from reelhouse.llm.near_duplicates import choose_bands, keep_one_per_class, near_duplicates
from reelhouse.llm.passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string, copies int"


def cut_by_hand(rows, window):
    texts = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    out = []
    for (name, _), words in zip(rows, texts, strict=True):
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((name, len(words), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("window", "crowded"), [(5, 8000), (5, 3), (12, 2)])
def test_repeated_passages_equal_a_search_by_hand(spark, window, crowded):
    draw = random.Random(window)
    rows = [(draw.choice([None, *range(30)]), " \n".join(draw.choice(["a", "é", "b b", "c"]) for _ in range(draw.randint(0, 60)))) for _ in range(60)]
    rows += [(1, None), (2, ""), (3, "a " * 90), (3, "a " * 90), (4, "b " * 3000)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = remove_repeated_passages(df, window, crowded=crowded, digest=True)
    assert sorted([tuple(r) for r in got.collect()], key=str) == cut_by_hand(rows, window)


def links_by_hand(rows, n=5, similarity=0.8):
    sets = []
    for _, text in rows:
        w = WORD.findall(text or "")
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= similarity * len(a | b):
                links[i] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (name, _) in zip(group, rows, strict=True):
        least[g] = min(least.get(g, name), name)
    return sorted((name, least[g], k) for g, k, (name, _) in zip(group, links, rows, strict=True))


@pytest.fixture(scope="module")
def families():
    draw = random.Random(8)
    rows = []
    for _ in range(12):
        base = [f"w{draw.randint(0, 500)}" for _ in range(draw.randint(60, 200))]
        for _ in range(draw.randint(1, 12)):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2])):
                copy[draw.randrange(len(copy))] = "edited"
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "two words"), (904, "two  words"), (905, "two"), (906, "x " * 5000)]
    return rows


@pytest.mark.parametrize("block", [128, 4])
def test_classes_and_links_equal_all_pairs(spark, families, block):
    df = spark.createDataFrame([(*r, "x", 1) for r in families], SCHEMA)
    got = near_duplicates(df, block=block, recall=0.9999).collect()
    assert sorted(tuple(r)[:3] for r in got) == links_by_hand(families)


def test_one_document_of_each_class_stays(spark, families):
    rows = [*families, (3, families[3][1]), (None, families[5][1])]
    kept = keep_one_per_class(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), recall=0.9999)
    assert kept.columns == ["doc_id", "text", "key", "copies"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c, _ in links_by_hand(families)})


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = choose_bands(similarity, 0.99)
        assert 1 - (1 - similarity**rows) ** bands >= 0.99


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == keep_one_per_class(none).count() == remove_repeated_passages(none).count() == 0
