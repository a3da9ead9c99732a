import math

import duckdb


def norm(v):
    """Comparable form of a result value: floats rounded, NaN as None,
    sequences as tuples."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in values]


def sort_key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(a, b, ordered: bool = False) -> bool:
    a, b = rows_of(a), rows_of(b)
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    return a == b


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("movies", "ratings", "rating_updates", "tags", "tag_updates", "rating_feed", "movie_updates"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
