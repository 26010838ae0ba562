"""Arithmetic on timezone-naive timestamps.

`date_trunc`, `timestampdiff`, `unix_timestamp` and `date_format` first convert a `timestamp_ntz` to
the session time zone, which shifts values around DST transitions. These helpers avoid that.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_since(start: datetime, ts: Column) -> Column:
    """Return the whole seconds from `start` to `ts`, which must not be earlier than `start`."""
    return (ts - timestamp_literal(start)).cast("bigint")


def to_ordinal_seconds(ts: Column) -> Column:
    """Convert to whole seconds since the start of year 1, so that differences are durations."""
    return seconds_since(datetime.min, ts)


def from_ordinal_seconds(seconds: Column) -> Column:
    """Convert the result of `to_ordinal_seconds` back to a `timestamp_ntz`."""
    return timestamp_literal(datetime.min) + seconds.cast("interval second")


def to_stream_time(ts: Column) -> Column:
    """Convert a `timestamp_ntz` to the `timestamp` type required by windows and watermarks.

    A watermark starts at the epoch and drops earlier events, so the start of year 1 is mapped to
    the epoch. As a result, watermarks in streaming progress reports appear 1969 years ahead.
    """
    return F.timestamp_seconds(
        (ts - timestamp_literal(datetime.min)).cast("decimal(18,6)")
    )


def from_stream_time(stream_ts: Column) -> Column:
    """Convert the result of `to_stream_time` back to a `timestamp_ntz`."""
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return timestamp_literal(datetime.min) + microsecond * F.unix_micros(stream_ts)
