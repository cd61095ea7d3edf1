"""Conversions between message timestamps and the event times used for watermarks and windows.

Spark initializes every watermark to 1970 and drops rows at or before it, even from a backlog. Event times
are therefore shifted forward by 2,000 years: a watermark reported in 4021 corresponds to 2021.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import timestamp_micros, unix_micros, window

from cabrank.functions.times import (
    epoch_micros,
    from_epoch_micros,
    format_interval,
    to_micros,
)

_EVENT_TIME_SHIFT = dt.date(4000, 1, 1) - dt.date(2000, 1, 1)


def to_event_time(msg_time: Column) -> Column:
    return timestamp_micros(epoch_micros(msg_time) + to_micros(_EVENT_TIME_SHIFT))


def from_event_time(event_time: Column) -> Column:
    return from_epoch_micros(unix_micros(event_time) - to_micros(_EVENT_TIME_SHIFT))


def event_window(event_time_col: str, size: dt.timedelta, step: dt.timedelta) -> Column:
    """Return windows of length `size`, aligned to multiples of `step` in unshifted message time."""
    return window(
        event_time_col,
        format_interval(size),
        format_interval(step),
        format_interval(_EVENT_TIME_SHIFT % step),
    )
