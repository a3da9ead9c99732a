import random
import re
from collections import Counter

import numpy as np
import pytest

from reelhouse.llm.quality_model import classify_quality, count_scores, keep_good, train_quality_model
from reelhouse.llm.quality_rules import ABSTAIN, BAD, GOOD, RULES, filter_by_votes, fit_votes, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures_by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_counts_by_hand(spark):
    draw = random.Random(2)
    parts = ["a", "b ", "c ", "\n", " ", "é😀 ", " ", "#", " a b c \n", "\x0b"]
    rows = [(k, "".join(draw.choice(parts) for _ in range(draw.randint(0, 60)))) for k in range(300)] + [(900, None), (901, ""), (902, "x y " * 9000)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:6] for r in text_measures(df).collect()}
    assert got == {k: measures_by_hand(t) for k, t in rows}


def texts(n, seed):
    """Invented texts: good prose, and three kinds of bad text."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 9))) for _ in range(900)]
    out = []
    for k in range(n):
        words = [draw.choice(vocabulary) for _ in range(draw.randint(60, 250))]
        kind = draw.choice(["good"] * 7 + ["symbols", "capitals", "repeats"])
        if kind == "symbols":
            words = [w + draw.choice(["###", "$$$", "%%%"]) for w in words]
        elif kind == "capitals":
            words = [w.upper() + "!!" for w in words]
        elif kind == "repeats":
            words = words[:12] * 8
        out.append((k, ". ".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9)), int(kind == "good")))
    return out


@pytest.fixture(scope="module")
def corpus(spark):
    rows = texts(900, 5)
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows] + [(5000, None, "x"), (5001, "", "x"), (None, "no id", "x")], "doc_id long, text string, score string")
    return rows, docs, spark.createDataFrame([(k, q) for k, _, q in rows], "doc_id long, quality int")


def test_rules_without_labels_find_bad_texts(corpus):
    rows, docs, _ = corpus
    kept = {r.doc_id: r.kept for r in filter_by_votes(docs).collect()}
    assert len(kept) == len(rows) + 3 and not kept[5000] and not kept[5001]
    assert sum(kept[k] != bool(q) for k, _, q in rows) <= 0.02 * len(rows)


def test_kinds_known_to_two_rules_are_found():
    """Made-up votes: rules 0 and 1 know one kind of bad text, 2 and 3 another."""
    counts = {(0, 0, 0, 0, GOOD): 9000, (BAD, BAD, 0, 0, GOOD): 700, (BAD, 0, 0, 0, GOOD): 40, (0, 0, BAD, BAD, GOOD): 90, (0, 0, 0, BAD, GOOD): 9}
    base, adds = fit_votes(counts)
    good = [base + sum(add[v] for add, v in zip(adds, pattern, strict=True)) > 0 for pattern in counts]
    assert good[0] and not good[1] and not good[3]


def test_a_rule_that_votes_at_random_is_outvoted(corpus):
    """One more rule is against every tenth text, whatever it holds."""
    rows, docs, _ = corpus
    rules = RULES | {"random": ("doc_id % 10", None, 8.5)}
    found = {r.doc_id: r for r in filter_by_votes(docs, rules).collect() if r.doc_id is not None and not r.base_failed}
    assert all(found[k].kept for k, _, q in rows if q and k % 10 == 9)
    assert sum(found[k].kept != bool(q) for k, _, q in rows if k in found) <= 0.02 * len(rows)
    # Kept is not the same as without any vote against.
    assert any(r.kept and r.vote_random == BAD for r in found.values())


def test_probabilities_equal_a_plain_version(corpus):
    """Expectation-maximisation over single texts, not counts of votes."""
    _, docs, _ = corpus
    found = [r for r in filter_by_votes(docs).collect() if not r.base_failed]
    votes = np.array([[r[f"vote_{name}"] for name in RULES] for r in found])
    cast = [votes == v for v in (BAD, ABSTAIN, GOOD)]
    prior, worth, score = 0.8, 5, np.log(0.8 / 0.2) - cast[0].sum(axis=1) * np.log(3)
    for _ in range(50):
        good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        n = np.array([good.sum(), (1 - good).sum()])
        share = (n[0] + worth * prior) / (len(votes) + worth)
        score = np.log(share / (1 - share))
        for found_votes, beliefs in zip(cast, ((0.05, 0.4), (0.55, 0.4), (0.4, 0.2)), strict=True):
            rates = [(weight @ found_votes + worth * belief) / (m + worth) for weight, m, belief in zip((good, 1 - good), n, beliefs, strict=True)]
            score = score + found_votes @ np.log(rates[0] / rates[1])
    assert np.allclose([r.probability for r in found], 1 / (1 + np.exp(-score)), atol=1e-6)


def test_classifier_on_documents_it_has_not_seen(corpus):
    rows, docs, labels = corpus
    scored = {r.doc_id: r for r in classify_quality(docs, labels).collect()}
    unseen = [(scored[k].predicted, q) for k, _, q in rows if scored[k].held_out]
    assert len(scored) == len(rows) + 3 and len(unseen) > 100
    assert sum(p == q for p, q in unseen) >= 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in scored.values())


def test_all_documents_count_for_the_prior(corpus):
    _, docs, labels = corpus
    model = train_quality_model(docs, labels, sample=300)
    assert count_scores(docs, model).sum() == docs.count()
    assert 0.6 < model.prior < 0.8  # seven of ten texts are good


def test_columns_named_like_a_score_stay(corpus):
    _, docs, labels = corpus
    assert keep_good(docs.withColumnsRenamed({"score": "_score"}), labels).columns == ["doc_id", "text", "_score"]


def test_keeping_good_rows_keeps_their_columns(corpus):
    rows, docs, labels = corpus
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {k for k, _, q in rows if q} - {r.doc_id for r in kept.collect()} == set()


def test_empty_tables(corpus):
    _, docs, labels = corpus
    assert filter_by_votes(docs.limit(0)).count() == classify_quality(docs.limit(0), labels).count() == 0
    assert {r.score for r in classify_quality(docs, labels.limit(0)).collect()} == {0.5}
