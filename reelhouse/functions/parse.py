"""Lenient parsing of raw text columns into typed values.

Raw delivery files carry every value as text, with padding, stray header
lines and malformed numbers. These helpers turn such text into typed
columns without ever failing the job: text that does not have the expected
form becomes null. Everything is a native Spark expression, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters decimal text may hold; anything else ('1e5', '1.5d', 'NaN') is
# rejected before the cast, which alone would accept such Java number forms.
DECIMAL_CHARS = "0123456789.+- \t\n\r\f"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range a
# calendar value can be shown in.
MIN_EPOCH_S = -62135596800
MAX_EPOCH_S = 253402300799

# The star values of a valid rating: 0.5 to 5.0 in half steps.
STAR_VALUES = [x / 2 for x in range(1, 11)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """32-bit integer written by the text after trimming white space
    (optional sign, ASCII digits, leading zeros allowed); null for other text
    ('3.5', '123.0', '1e3', '') and for overflow.

    Spark's ANSI string-to-integer conversion is exactly this rule, and
    ``try_cast`` turns its failures into null instead of errors.
    """
    return _col(c).try_cast("int")


def parse_long(c: Column | str) -> Column:
    """64-bit integer written by the trimmed text; fractions, letters and ''
    give null."""
    return _col(c).try_cast("bigint")


def parse_decimal(c: Column | str) -> Column:
    """Decimal number written by the trimmed text as a double ('4', '6.0',
    '-1' parse; 'n/a', '4,5', '1e5' and '' give null). No range check."""
    x = _col(c)
    return F.when(F.translate(x, DECIMAL_CHARS, "") == F.lit(""), x.try_cast("double"))


def is_star_rating(value: Column | str) -> Column:
    """True when a parsed rating is a star value: 0.5 to 5.0 in half steps."""
    return _col(value).isin(STAR_VALUES)


def non_empty(c: Column | str) -> Column:
    """True when text is non-null and not empty after trimming white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "") != F.lit("")
