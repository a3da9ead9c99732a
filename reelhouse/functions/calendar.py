"""Calendar parts of epoch-second event times, in an explicit time zone.

For UTC, parts come from integer arithmetic: the day number and the second
of the day of ``ts``, with the date built by ``date_from_unix_date``. For
other zones the local wall-clock time is derived as a ``TIMESTAMP_NTZ``
value: the instant ``ts`` seconds after 1970-01-01 UTC, converted from UTC
to ``tz``. Neither path reads the session time zone, so results are the
same on every cluster. Values outside years 1 to 9999 give null rather than
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.parse import MAX_EPOCH_S, MIN_EPOCH_S, _col


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def local_time(ts: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` of epoch seconds ``ts`` as TIMESTAMP_NTZ.

    Null when ``ts`` is null or its wall-clock year falls outside 1 to 9999.
    """
    t = _col(ts)
    utc = F.when(in_calendar_range(t), F.timestamp_add("SECOND", t, _epoch_ntz()))
    if is_utc(tz):
        return utc
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    return F.when(F.year(local).between(1, 9999), local)


def in_calendar_range(ts: Column | str) -> Column:
    """True when epoch seconds fall in UTC years 1 to 9999."""
    return _col(ts).between(F.lit(MIN_EPOCH_S), F.lit(MAX_EPOCH_S))


def is_utc(tz: str) -> bool:
    return tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC")


def _utc_second_of_day(ts: Column) -> Column:
    return F.when(in_calendar_range(ts), F.pmod(ts, F.lit(86400)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of epoch seconds; null outside years 1 to 9999."""
    t = _col(ts)
    days = ((t - _utc_second_of_day(t)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of epoch seconds."""
    return (_utc_second_of_day(_col(ts)) / F.lit(3600)).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """UTC minute of the hour of epoch seconds."""
    return ((_utc_second_of_day(_col(ts)) % F.lit(3600)) / F.lit(60)).cast("int")


def _parts(t: Column, tz: str) -> dict[str, Column]:
    if is_utc(tz):
        date = utc_date(t)
        return {
            "year": F.year(date), "month": F.month(date), "dayOfMonth": F.dayofmonth(date),
            "dayOfWeek": F.dayofweek(date), "hour": utc_hour(t), "minute": utc_minute(t),
        }
    local = local_time(t, tz)
    return {
        "year": F.year(local), "month": F.month(local), "dayOfMonth": F.dayofmonth(local),
        "dayOfWeek": F.dayofweek(local), "hour": F.hour(local), "minute": F.minute(local),
    }


def am_pm_of_hour(hour: Column) -> Column:
    """'AM' for hours 0-11, 'PM' for 12-23, null for a null hour."""
    return F.when(hour < 12, F.lit("AM")).when(hour >= 12, F.lit("PM"))


def calendar_columns(ts: Column | str, tz: str = "UTC", compat: bool = False) -> dict[str, Column]:
    """The calendar columns of an event fact, keyed by output name.

    Default: year, month, dayOfMonth, dayOfWeek (1 Sunday to 7 Saturday, int),
    hour, minute and am_pm of the local time in ``tz``.

    ``compat=True`` reproduces the legacy warehouse layout: ``dayOfWeek`` is
    text, the minute column is named ``minitue`` and ``am_pm`` is taken from
    the hour of ``floor(ts / 1000)`` seconds, i.e. the event time misread as
    milliseconds.
    """
    t = _col(ts)
    parts = _parts(t, tz)
    cols = {k: parts[k] for k in ("year", "month", "dayOfMonth", "dayOfWeek", "hour")}
    if not compat:
        cols["minute"] = parts["minute"]
        cols["am_pm"] = am_pm_of_hour(parts["hour"])
    else:
        cols["dayOfWeek"] = cols["dayOfWeek"].cast("string")
        cols["minitue"] = parts["minute"]
        misread = F.floor(t / 1000).cast("bigint")
        cols["am_pm"] = am_pm_of_hour(_parts(misread, tz)["hour"])
    return cols


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of epoch seconds, null outside years 1 to 9999."""
    return utc_date(ts)
