"""Day keys (``yyyyMMdd`` text) and time conversions that do not depend on the session zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_KEY = "yyyyMMdd"
MICROSECOND_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_MICROSECOND_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"


def _epoch_ntz() -> Column:
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def day_key_to_date(day_key: Column) -> Column:
    """Date of a ``yyyyMMdd`` key; null for text that is not a valid key."""
    return F.try_to_date(day_key, DAY_KEY)


def is_day_key(text: Column) -> Column:
    """Whether ``text`` is a valid ``yyyyMMdd`` key. A cast takes a fraction of the time of a parse by pattern."""
    parts = [F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)]
    return text.rlike(r"^[0-9]{8}\z") & F.concat_ws("-", *parts).try_cast("date").isNotNull()


def date_to_day_key(day: Column) -> Column:
    """``yyyyMMdd`` key of a date (dates carry no zone, so the key is the same everywhere)."""
    return F.date_format(day, DAY_KEY)


def day_key_range(begin: str, days: int) -> tuple[str, str]:
    """First and last day key of the ``days``-day period starting at ``begin`` (a Python value,
    for filters that can then be pushed into the scan)."""
    first = _dt.datetime.strptime(begin, "%Y%m%d").date()
    last = first + _dt.timedelta(days=days - 1)
    return begin, last.strftime("%Y%m%d")


def epoch_seconds_to_wall(seconds: Column, zone: str = "UTC") -> Column:
    """Wall-clock time (``timestamp_ntz``) of Unix ``seconds`` in ``zone``."""
    utc_wall = F.timestamp_add("SECOND", seconds, _epoch_ntz())
    if zone == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def epoch_seconds_to_day_key(seconds: Column, zone: str = "UTC") -> Column:
    """``yyyyMMdd`` day of Unix ``seconds`` in ``zone`` (null stays null)."""
    return F.date_format(epoch_seconds_to_wall(seconds, zone), DAY_KEY)


def instant_to_utc_text(ts: Column, pattern: str) -> Column:
    """Format a timestamp instant as UTC wall-clock text."""
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
    return F.date_format(wall, pattern)


def utc_text_to_instant(text: Column, pattern: str) -> Column:
    """Parse UTC wall-clock text into a timestamp instant; null when it does not parse."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
    if pattern != MICROSECOND_TEXT:
        return parsed
    # A cast gives the same instant in a fraction of the time, but would also take other forms of text.
    return F.when(text.rlike(_MICROSECOND_SHAPE), F.concat(text, F.lit("Z")).try_cast("timestamp")).otherwise(parsed)


def day_keys(first: str, last: str) -> list[str]:
    """All day keys from ``first`` to ``last``, both included."""
    begin, end = (_dt.datetime.strptime(key, "%Y%m%d") for key in (first, last))
    days = (end - begin).days
    return [(begin + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(days + 1)]
