"""Delimited text files: delivery-file reads and writes.

Values are kept as text exactly as written. Quoting follows RFC 4180: fields
holding the delimiter, quotes or line breaks are enclosed in double quotes and
inner quotes are doubled. Spark's default CSV escape character is a
backslash, which mangles doubled quotes, so the quote character is used as
the escape by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.schema import bind_schema
from reelhouse.schemas import text_schema

# With Spark's default null marker '' a quoted empty field reads back as null.
# A NUL character never occurs in delivery text, so with it as the marker only
# an unquoted empty field is null and a quoted empty field stays ''.
NULL_MARKER = "\u0000"

_READ_OPTIONS = {
    "nullValue": NULL_MARKER,
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_header(spark: SparkSession, path: str, sep: str = ",", escape: str = '"') -> list[str]:
    """The column names in a file's first line; only the start of it is read."""
    return spark.read.options(**{**_READ_OPTIONS, "sep": sep, "escape": escape}).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    sep: str = ",",
    escape: str = '"',
    multi_line: bool = True,
) -> DataFrame:
    """Read delimited text with a header line; columns bound by header name.

    Every value stays text. The header may list the columns in any order; a
    required column missing from it raises MissingColumnError naming it. All files
    of one call must have the same header: reading one that differs fails.
    ``multi_line`` allows quoted line breaks; it reads each file in one task,
    so a large delivery should arrive as many files (or set it to False when
    values hold no line breaks, to split files).
    """
    reader = spark.read.options(**{**_READ_OPTIONS, "sep": sep, "escape": escape, "multiLine": str(multi_line).lower()})
    paths = path if isinstance(path, str) else list(path)
    # The first file's header gives the order; every file is then held to it.
    df = reader.schema(reader.csv(paths).schema).option("enforceSchema", "false").csv(paths)
    return bind_schema(df, text_schema(*columns))


def read_csv_by_position(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    sep: str = ",",
    escape: str = '"',
    multi_line: bool = True,
) -> DataFrame:
    """Read delimited text by position, naming the first fields ``columns``.

    No header handling: a header line stays as an ordinary data row, which
    ``drop_header_rows`` can remove later. Extra fields are ignored and
    missing ones are null.
    """
    opts = {**_READ_OPTIONS, "header": "false", "sep": sep, "escape": escape, "multiLine": str(multi_line).lower()}
    return spark.read.options(**opts).schema(text_schema(*columns)).csv(path if isinstance(path, str) else list(path))


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``df`` as UTF-8 delimited text with a header line.

    Leading and trailing white space is kept, nulls are written as empty
    fields and empty strings as a quoted empty field. ``single_file``
    coalesces to one file and suits only small tables.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .options(
            header="true",
            sep=sep,
            escape='"',
            quote='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            encoding="UTF-8",
        )
        .csv(path)
    )
