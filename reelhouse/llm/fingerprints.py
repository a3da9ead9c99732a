"""Document fingerprints by winnowing.

Of the hashes of all five-word runs of a text, the smallest in every window of
six neighbouring ones is kept with its place; of equal ones the rightmost. Two
texts that share ten words in a row so always share a fingerprint, wherever the
words stand, while fewer than a third of all hashes is kept. Everything is a
Spark expression over single rows: no Python worker, no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 6
# Words end at ASCII white space. In scripts without spaces (from Thai to Khmer,
# and from CJK radicals to Hangul) each sign is a word.
WORD_ENDS = r"[ \t-\r]+|(?<=[฀-໿က-႟ក-៿⺀-퟿])"
# A mark is one number: 31 bits of hash, then 32 bits that fall with the place,
# so that the least of several marks is the rightmost of the smallest hashes.
LAST = 0xFFFFFFFF


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _windows(values: Column, size: int) -> Column:
    """The least value of every run of ``size``, in steps that double the run."""

    def widened(values: Column, step: int) -> Column:
        return _let(values, lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + step))))

    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values, reach = widened(values, step), reach + step
    return values


def winnow(text: Column | str, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of marks by position.

    A mark holds the ``hash_of`` a run and the ``position_of`` its first word,
    counted from 0. Case and the
    kind of white space do not matter. A text of fewer than ``gram`` words has
    one run, all of it; null and empty texts have an empty fingerprint. Equal
    texts have equal fingerprints.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), WORD_ENDS), "")

    def first(values: Column, less: int) -> Column:
        """Without the last runs, which would reach over the end; one stays."""
        return _let(values, lambda v: F.slice(v, F.lit(1), F.greatest(F.size(v) - less, F.lit(1))))

    def run(v: Column) -> Column:
        hashed = F.transform(v, lambda w, i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(w, *[F.get(v, i + k) for k in range(1, gram)]), 33), 32) + (F.lit(LAST) - i))
        return first(hashed, gram - 1)

    return F.array_distinct(_let(_let(words, run), lambda h: first(_windows(h, window), window - 1)))


def hash_of(mark: Column) -> Column:
    return F.shiftright(mark, 32)


def position_of(mark: Column) -> Column:
    return F.lit(LAST) - mark.bitwiseAND(F.lit(LAST))


def hashes_of(fingerprint: Column | str) -> Column:
    """The different hashes of a fingerprint, four bytes each: all that a
    comparison needs, where fingerprints have to travel."""
    fingerprint = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    return F.array_distinct(F.transform(fingerprint, lambda m: hash_of(m).cast("int")))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Of the hashes in either of two ``hashes_of`` fingerprints, the share that
    both have: 0 to 1. Two empty fingerprints are alike (1)."""
    return _let(F.size(F.array_union(a, b)), lambda n: F.when(n == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / n))


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as text: 'position:hash', by position, parted by spaces."""
    fingerprint = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    return F.array_join(F.transform(fingerprint, lambda m: F.concat_ws(":", position_of(m).cast("string"), F.lower(F.hex(hash_of(m))))), " ")
