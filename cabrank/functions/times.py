"""Wall-clock timestamp (`timestamp_ntz`) arithmetic that is independent of the session time zone.

`date_trunc`, `date_format` and `timestampdiff` first convert to the session time zone, which shifts
timestamps that fall in a daylight saving gap. These functions avoid that conversion.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
_EPOCH = dt.datetime(1970, 1, 1)


def timestamp_ntz_lit(value: dt.date) -> Column:
    """Create a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    return trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    return timestamp_add("HOUR", hour(ts), ts.cast("date").cast("timestamp_ntz"))


def format_month(ts: Column) -> Column:
    """Format a timestamp as yyyy-MM."""
    return substring(ts.cast("date").cast("string"), 1, 7)


def format_timestamp_sql(ts: str) -> str:
    """Return SQL that formats a timestamp as yyyy-MM-dd HH:mm:ss."""
    return f"substring_index(CAST({ts} AS STRING), '.', 1)"


def in_date_range(ts: Column, start_date: dt.date, end_date: dt.date) -> Column:
    """Check whether a timestamp's date is between `start_date` and `end_date`, inclusive."""
    return (ts >= timestamp_ntz_lit(start_date)) & (
        ts < timestamp_ntz_lit(end_date + dt.timedelta(days=1))
    )


def to_micros(duration: dt.timedelta) -> int:
    return duration // dt.timedelta(microseconds=1)


def _decimal_epoch_seconds(ts: Column) -> Column:
    return (ts - timestamp_ntz_lit(_EPOCH)).cast("decimal(18,6)")


def epoch_seconds(ts: Column) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    return floor(_decimal_epoch_seconds(ts)).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    return (_decimal_epoch_seconds(ts) * MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, timestamp_ntz_lit(_EPOCH))


def from_epoch_micros_sql(micros: str) -> str:
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '{_EPOCH}')"


def as_instant(ts: Column) -> Column:
    """Convert a `timestamp_ntz` to a `timestamp`, interpreting it as UTC."""
    return timestamp_micros(epoch_micros(ts))


def from_instant(instant: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC. Inverse of `as_instant`."""
    return from_epoch_micros(unix_micros(instant))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round a value in seconds or microseconds down to a multiple of `step`."""
    return value - pmod(value, lit(step))


def format_interval(duration: dt.timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"
