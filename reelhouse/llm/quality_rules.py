"""Quality filtering by rules that vote.

Each rule looks at one measure of a text and votes good, bad or abstains. How
reliable each vote is follows from how the rules agree over the whole corpus,
by expectation-maximisation without any labels; a text is kept if it is
probably good. Everything runs as Spark expressions; Spark's driver sees only
the number of texts per combination of votes, at most 3 to the power of rules.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.components import materialize

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
GOOD, ABSTAIN, BAD = 1, 0, -1
# The first guess at how often a vote is right. It lets two votes against a text
# outweigh what is usual, but not one: what a rule says counts for more only if
# others say so too.
FIRST_GUESS = 0.75
# What is believed of any rule before the corpus is seen, worth this many texts:
# how often it votes bad, abstains and votes good, on good texts and on bad ones.
WEAK_TEXTS = 5
BELIEF = {True: {BAD: 0.05, ABSTAIN: 0.55, GOOD: 0.4}, False: {BAD: 0.4, ABSTAIN: 0.4, GOOD: 0.2}}

# Rule: (measure, good below, bad above). Between the two it abstains. Rules
# that know one kind of bad text say nothing about others: they never vote good.
# Every kind is known to at least two rules, which look at it in different ways.
RULES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", None, 0.05),
    "marked_words": ("n_marked / greatest(n_words, 1)", None, 0.1),
    "letters": ("1 - n_letters / greatest(word_chars, 1)", None, 0.1),
    "capitals": ("n_capitals / greatest(word_chars, 1)", None, 0.35),
    "capital_words": ("n_capital_words / greatest(n_words, 1)", None, 0.2),
    "shouting": ("n_loud / greatest(n_words, 1)", None, 0.2),
    "repetition": ("n_repeat_words / greatest(n_words, 1)", None, 0.3),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", None, 0.5),
    "word_length": ("abs(word_chars / greatest(n_words, 1) - 6)", 3.0, 5.0),
    "sentence_length": ("n_words / greatest(n_stops, 1)", 60.0, 150.0),
}


def _count(signs: str) -> Column:
    return F.length("signs") - F.length(F.translate("signs", signs, ""))


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts over every text: the id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_lines, n_letters, n_capitals, n_loud, n_stops,
    n_marked (words with a symbol) and n_capital_words (in capitals, two or more).

    Words are runs of anything but ASCII white space. n_dup_lines counts lines
    with a word that equal an earlier one; n_repeat_words the words in
    three-word windows that the text has twice or more. Null counts as empty.
    """
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    rows = rows.select(
        id_column,
        F.array_remove(F.split("text", r"[ \t-\r]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        # What is neither a small letter nor white space; most counts read only this.
        F.regexp_replace("text", r"[ \t-\r[\p{L}&&[^\p{Lu}]]]++", "").alias("signs"),
        F.regexp_count("text", F.lit(rf"[{SYMBOLS}][^ \t-\r]*+")).alias("n_marked"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2,}+(?!\p{L})")).alias("n_capital_words"),
    ).withColumn("capitals", F.regexp_replace("signs", r"[^\p{Lu}]++", ""))
    # Windows as (hash, place), sorted: equal windows are neighbours.
    windows = F.transform("words", lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))
    rows = rows.withColumn("n_words", F.size("words")).withColumn(
        "windows", F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.col("n_words") - 2, F.lit(0)))))
    again = F.filter("windows", lambda w, k: (w["h"] == F.get("windows", k + 1)["h"]) | (w["h"] == F.get("windows", F.greatest(k - 1, F.when(k == 0, -1).otherwise(0)))["h"]))
    rows = rows.withColumn("places", F.sort_array(F.transform(again, lambda w: w["i"])))
    covered = F.transform("places", lambda p, k: F.coalesce(F.least(F.get("places", k + 1) - p, F.lit(3)), F.lit(3)))
    whole = {
        "n_words": F.col("n_words"), "word_chars": F.length(F.array_join("words", "")), "n_symbols": _count(SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")), "n_repeat_words": F.aggregate(covered, F.lit(0), lambda a, b: a + b),
        "n_lines": F.size("lines"), "n_capitals": F.length("capitals"), "n_loud": _count("!"), "n_stops": _count(".!?"),
        "n_marked": F.col("n_marked"), "n_capital_words": F.col("n_capital_words"),
    }
    whole["n_letters"] = whole["word_chars"] - F.length("signs") + whole["n_capitals"]
    return rows.select(id_column, *(c.cast("long").alias(name) for name, c in whole.items()))


def fit_votes(patterns: Mapping[tuple[int, ...], int], prior: float = 0.8, rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over counts of vote combinations.

    Returns the log-odds of good before any vote, and what each vote of each
    rule adds to them: how much more often it falls on good texts than on bad
    ones. A rule that votes at random so adds nothing. Abstaining is a vote too:
    where most bad texts are voted against, silence speaks for a text. ``prior``
    is the share of good texts in the first guess.
    """
    size, total = len(next(iter(patterns), ())), sum(patterns.values())

    def logit(p: float) -> float:
        p = min(max(p, 1e-4), 1 - 1e-4)
        return math.log(p / (1 - p))

    base, adds = logit(prior), [{GOOD: 0.0, ABSTAIN: 0.0, BAD: -logit(FIRST_GUESS)} for _ in range(size)]
    for _ in range(rounds if total else 0):
        texts = {True: 0.0, False: 0.0}
        votes = [{(y, v): 0.0 for y in texts for v in BELIEF[y]} for _ in range(size)]
        for pattern, n in patterns.items():
            score = base + sum(add[v] for add, v in zip(adds, pattern, strict=True))
            good = 1 / (1 + math.exp(-max(-30.0, min(30.0, score))))
            for y, part in ((True, good * n), (False, (1 - good) * n)):
                texts[y] += part
                for k, v in enumerate(pattern):
                    votes[k][y, v] += part
        base = logit((texts[True] + WEAK_TEXTS * prior) / (total + WEAK_TEXTS))

        def rate(k: int, y: bool, v: int, votes=votes, texts=texts) -> float:
            return (votes[k][y, v] + WEAK_TEXTS * BELIEF[y][v]) / (texts[y] + WEAK_TEXTS)

        adds = [{v: math.log(rate(k, True, v) / rate(k, False, v)) for v in BELIEF[True]} for k in range(size)]
    return base, adds


def filter_by_votes(docs: DataFrame, rules: Mapping[str, tuple[str, float | None, float]] = RULES, least: float = 0.5, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Every document's measures, base_failed, probability and kept.

    base_failed: fewer than LEAST_WORDS words, or over half of them in
    repeated windows; such texts are not kept and have no say in how reliable
    the rules are. Others are kept from a probability of ``least``. One row for
    each input row; other columns are ignored. The measures are computed once.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    votes = [F.when(F.expr(m) > high, BAD).when(F.expr(m) < F.lit(low), GOOD).otherwise(ABSTAIN).alias(f"vote_{name}") for name, (m, low, high) in rules.items()]
    names = [f"vote_{name}" for name in rules]
    measured = materialize(text_measures(docs, id_column, text_column).withColumn("base_failed", failed).select("*", *votes))
    counts = {tuple(r[:-1]): r[-1] for r in measured.filter("not base_failed").groupBy(*names).count().collect()}
    base, adds = fit_votes(counts)
    score = F.lit(base)
    for name, add in zip(names, adds, strict=False):
        score += F.when(F.col(name) == GOOD, add[GOOD]).when(F.col(name) == BAD, add[BAD]).otherwise(add[ABSTAIN])
    scored = measured.withColumn("probability", 1 / (1 + F.exp(-score)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= least))


def quality_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: measures, the fixed checks, and the rules' verdict."""
    found = filter_by_votes(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
