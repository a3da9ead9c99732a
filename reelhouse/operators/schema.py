"""Schema-level operators: binding to a contract, casting, projecting,
and removing stray header rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions.parse import parse_decimal, parse_int, parse_long


class MissingColumnError(ValueError):
    """A frame lacks a column its contract requires."""


def bind_schema(df: DataFrame, contract: StructType | Sequence[str]) -> DataFrame:
    """Return ``df`` with exactly the contract's columns, named and ordered as
    the contract, found by case-insensitive name. Extra columns are dropped.

    Raises MissingColumnError naming every missing column. The check runs on
    the analyzed schema, before any row is read.
    """
    names = contract.fieldNames() if isinstance(contract, StructType) else list(contract)
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    missing = [n for n in names if n.lower() not in by_lower]
    if missing:
        raise MissingColumnError(f"missing column(s) {', '.join(missing)}; found {', '.join(df.columns)}")
    cols = [F.col(f"`{by_lower[n.lower()]}`").alias(n) for n in names]
    if isinstance(contract, StructType):
        cols = [c.cast(f.dataType) for c, f in zip(cols, contract.fields)]
    return df.select(*cols)


_PARSERS = {"int": parse_int, "bigint": parse_long, "double": parse_decimal}


def cast_columns(df: DataFrame, types: Mapping[str, str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Parse text columns to typed ones; text that does not parse becomes null.

    ``types`` maps a column to 'int', 'bigint' or 'double'; ``rename`` maps a
    column to its output name. Other columns pass through unchanged and the
    column order is kept. Casting never fails the job.
    """
    rename = dict(rename or {})
    out = []
    for c in df.columns:
        expr: Column = _PARSERS[types[c]](c) if c in types else F.col(c)
        out.append(expr.alias(rename.get(c, c)))
    return df.select(*out)


def parse_ratings(raw: DataFrame) -> DataFrame:
    """Typed rating events: userId int, movieId int, rating double, ts bigint."""
    return raw.select(
        parse_int("userId").alias("userId"),
        parse_int("movieId").alias("movieId"),
        parse_decimal("rating").alias("rating"),
        parse_long("timestamp").alias("ts"),
    )


def project_columns(df: DataFrame, mapping: Iterable[tuple[str, str]]) -> DataFrame:
    """Rename, drop and order columns in one projection: keep each source
    column of ``mapping`` under its new name, in the given order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def is_header_row(columns: Sequence[str]) -> Column:
    """True when every named column holds its own name as text, exactly."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).eqNullSafe(F.lit(c))
    return cond


def drop_header_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove stray header lines left when files with headers were concatenated.

    A row is a header row when each of ``columns`` (default: all) equals its
    column name exactly. Rows matching only some names are kept, and so are
    repeats of ordinary rows.
    """
    return df.filter(~is_header_row(list(columns or df.columns)))
