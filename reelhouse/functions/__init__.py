"""Column-level building blocks: parsing, calendar parts, genres, titles, tags."""

from reelhouse.functions.calendar import am_pm_of_hour, calendar_columns, local_time, utc_day
from reelhouse.functions.parse import (
    is_star_rating,
    non_empty,
    parse_decimal,
    parse_int,
    parse_long,
)

__all__ = [
    "am_pm_of_hour",
    "calendar_columns",
    "is_star_rating",
    "local_time",
    "non_empty",
    "parse_decimal",
    "parse_int",
    "parse_long",
    "utc_day",
]
