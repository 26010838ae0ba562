"""Filters for live feed requests whose event time is close enough to arrival time to stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.functions.times import to_stream_time

TOLERANCE_SECONDS = 2 * 3600


def is_timely() -> Column:
    """Check whether a request arrived within the tolerance of its event time, early or late."""
    tolerance = F.make_dt_interval(secs=F.lit(TOLERANCE_SECONDS))
    return F.abs(F.col("received_at") - F.col("ts")) <= tolerance


def filter_timely_with_watermark(requests: DataFrame) -> DataFrame:
    """Return timely requests with an `event_time` watermark that drops none of them.

    In a feed ordered by `received_at`, one timely request can be a full tolerance early and the
    next a full tolerance late, so the delay covers both. Untimely requests are filtered out first,
    so a far-future timestamp cannot advance the watermark.
    """
    timely = requests.filter(is_timely()).withColumn(
        "event_time", to_stream_time(F.col("ts"))
    )
    return timely.withWatermark("event_time", f"{2 * TOLERANCE_SECONDS + 1} seconds")
