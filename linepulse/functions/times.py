"""Date, time and formatting helpers for epoch seconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from linepulse.functions.values import column

LOCAL_ZONE = "Europe/Helsinki"
HOUR = 3600
DAY = 86_400

# Spark stores timestamps as 64-bit microseconds, which overflow around the year 294,000.
_MAX_TIMESTAMP_SECONDS = (2**63 - 1) // 1_000_000
_SECONDS_IN_400_YEARS = 146_097 * DAY


def to_epoch_micros(instant: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware = instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
    return (aware - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        microseconds=1
    )


def before(seconds_col: str, instant: datetime) -> Column:
    """Check whether a column of epoch seconds is earlier than `instant`."""
    return F.col(seconds_col) < -(-to_epoch_micros(instant) // 1_000_000)


def time_bucket(seconds: Column | str, width: int) -> Column:
    """Return the index of the epoch-aligned bucket of `width` seconds that contains the time."""
    return F.floor(column(seconds) / width)


def epoch_to_utc_date(seconds: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(seconds, DAY).cast("int"))


def timestamp_to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_to_utc_date(F.unix_seconds(timestamp))


def is_on_utc_date(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp is on a UTC date, using a range to allow Parquet file skipping."""
    midnight = (day - date(1970, 1, 1)).days * DAY
    start, end = (
        F.timestamp_seconds(F.lit(second)) for second in (midnight, midnight + DAY)
    )
    return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)


def epoch_to_utc_ntz(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC `timestamp_ntz`, or null if outside Spark's range."""
    seconds = column(seconds)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    representable = seconds.between(-_MAX_TIMESTAMP_SECONDS, _MAX_TIMESTAMP_SECONDS)
    return F.timestamp_add("SECOND", F.when(representable, seconds), epoch)


def epoch_to_local_ntz(seconds: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to a `timestamp_ntz` in `zone`, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_utc_ntz(seconds))


def format_utc_time(seconds: Column | str) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss in UTC. Years above 9999 get a leading plus.

    Times outside Spark's timestamp range are formatted using the 400-year Gregorian calendar cycle.
    """
    seconds = column(seconds).cast("bigint")
    cycle = F.lit(_SECONDS_IN_400_YEARS)
    time_in_cycle = epoch_to_utc_ntz(F.pmod(seconds, cycle))
    n_cycles = F.call_function("div", seconds, cycle) - (seconds % cycle < 0).cast(
        "int"
    )
    year = F.format_string("%+d", F.year(time_in_cycle) + 400 * n_cycles)
    fallback = F.concat(year, F.substring(time_in_cycle.cast("string"), 5, 15))
    return F.coalesce(epoch_to_utc_ntz(seconds).cast("string"), fallback)


def format_local_time(seconds: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss in local time."""
    return epoch_to_local_ntz(seconds, zone).cast("string")


def service_day(text: Column | str) -> Column:
    """Parse an operating day (yyyyMMdd, with or without hyphens) to a date, or null if invalid.

    Tables are partitioned by the parsed date because a feed may put anything in the raw string.
    """
    digits = F.replace(column(text), F.lit("-"))
    iso_date = F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3")
    return F.when(digits.rlike(r"\A(19|20)[0-9]{6}\z"), iso_date.try_cast("date"))
