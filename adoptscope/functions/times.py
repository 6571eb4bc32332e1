"""Time expressions. All of them assume the session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# The one accepted text form of a time: 'YYYY-MM-DD HH:MM:SS'.
TIME_TEXT_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_time_text(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as a UTC timestamp; null for null, other forms or impossible dates."""
    return F.when(text.rlike(TIME_TEXT_PATTERN),
                  F.try_to_timestamp(text, F.lit(TIME_TEXT_FORMAT)))


def format_time_text(ts: Column) -> Column:
    return F.date_format(ts, TIME_TEXT_FORMAT)


def epoch_to_time(seconds: Column) -> Column:
    """Unix seconds as a timestamp, where 0 and null both mean 'never'."""
    return F.when(seconds.isNotNull() & (seconds != 0), F.timestamp_seconds(seconds))


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def hour_floor(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounding towards minus infinity, on longs."""
    return ((numerator - F.pmod(numerator, F.lit(denominator))) / F.lit(denominator)).cast("long")


def tenure_days(creation_time_text: Column, last_session_seconds: Column) -> Column:
    """Whole days from sign-up to last session, floored (so it may be negative).

    0 when the last session is null or 0 (never) or the sign-up text does not parse.
    """
    created = parse_time_text(creation_time_text)
    diff = last_session_seconds - F.unix_seconds(created)
    return F.when(
        last_session_seconds.isNotNull() & (last_session_seconds != 0) & created.isNotNull(),
        floor_div(diff, SECONDS_PER_DAY),
    ).otherwise(F.lit(0).cast("long"))
