"""Date and time expressions. The session time zone must be UTC (see
``hirelake.config.prepare_session``) so offsets convert to UTC wall-clock time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.text import as_col

# Accepted timestamp layouts: a date, or a date and time separated by a space
# or 'T', with an optional fraction of up to six digits and an optional UTC offset.
TIMESTAMP_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
)

# Day zero for jobs without an open date.
MISSING_OPEN_DATE = dt.datetime(1900, 1, 1)


def parse_timestamp(c: Column | str, formats: tuple[str, ...] = TIMESTAMP_FORMATS) -> Column:
    """Parse text with the first matching format; anything else is NULL."""
    c = as_col(c)
    parsed = F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])
    return parsed.cast("timestamp_ntz")


def ntz(value: dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value).cast("timestamp_ntz")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour spans from start to end, truncated toward zero, as a double."""
    return F.timestamp_diff("DAY", as_col(start), as_col(end)).cast("double")


def date_key(c: Column | str) -> Column:
    """A timestamp or date as a yyyymmdd integer; NULL stays NULL."""
    return F.date_format(as_col(c), "yyyyMMdd").cast("int")


def key_year(c: Column | str) -> Column:
    return (as_col(c) / 10000).cast("int")


def key_month(c: Column | str) -> Column:
    return ((as_col(c) / 100).cast("int") % 100).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from start to end with microsecond precision, as a double."""
    micros = F.unix_micros(as_col(end).cast("timestamp")) - F.unix_micros(as_col(start).cast("timestamp"))
    return micros / F.lit(1_000_000.0)
