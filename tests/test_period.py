from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from edgemeter.errors import InvalidArgumentError
from edgemeter.functions import times
from edgemeter.period import Period
from tests.support.inputs import make_df
from tests.support.results import assert_rows

MALFORMED_BOUNDS = (
    None,
    "",
    "2024-03-01",
    "2024-03-01T00:00:00",
    "2024-03-01 00:00:00Z",
    "2024-03-01T00:00:00.5Z",
    "2024-03-01T00:00:00+01:00",
    "2024-02-30T00:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T00:00:00Z\n",
)


@pytest.mark.parametrize("bound", MALFORMED_BOUNDS)
def test_rejects_malformed_bound(bound):
    with pytest.raises(InvalidArgumentError):
        Period("2024-03-01T00:00:00Z", bound)


def test_bounds_preserve_input_format_and_compare_by_value():
    period = Period.parse("2024-3-1T0:0:0Z/2024-3-1T23:59:59Z")
    assert period.start_date == "2024-3-1T0:0:0Z"
    assert period.padded() == Period("2024-03-01T00:00:00Z", "2024-03-01T23:59:59Z")
    assert period.seconds == 86_400
    assert period.closes_at(timedelta(hours=6)) == datetime(2024, 3, 2, 6)


def test_period_includes_entire_start_and_end_seconds(spark):
    start = datetime(2024, 3, 10, 2, 30)
    end = datetime(2024, 3, 11)
    microsecond = timedelta(microseconds=1)
    second = timedelta(seconds=1)
    inside = [(start,), (end,), (end + second - microsecond,)]
    outside = [(start - microsecond,), (end + second,)]
    df = make_df(spark, "ts timestamp_ntz", *inside, *outside, (None,))
    assert_rows(df.filter(Period.between(start, end).contains(F.col("ts"))), *inside)


def test_reversed_period_is_empty(spark):
    period = Period("2024-02-28T12:00:00Z", "2024-03-01T00:00:00Z")
    reversed_period = Period(period.end_date, period.start_date)
    dates = spark.range(1).select(period.dates(), reversed_period.dates()).first()
    assert dates == ([date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)], [])
    assert reversed_period.seconds == 0


def test_time_conversions_round_trip_across_dst_and_epoch_boundaries(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 11, 3, 1, 30),
        datetime.max,
    ]
    ts = F.col("ts")
    converted_df = make_df(spark, "ts timestamp_ntz", *zip(timestamps)).select(
        times.from_stream_time(times.to_stream_time(ts)),
        times.from_ordinal_seconds(times.to_ordinal_seconds(ts)),
    )
    assert_rows(
        converted_df,
        *((timestamp, timestamp.replace(microsecond=0)) for timestamp in timestamps),
    )
