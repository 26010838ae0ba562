"""Edge-case tests for the reports, with manually calculated expected values."""

from datetime import date, datetime, timedelta

from edgemeter.defaults import BILLING_MONTH
from edgemeter.period import Period
from edgemeter.reports.deliveries import find_log_gaps, measure_delivery_lag
from edgemeter.reports.peaks import find_busiest_windows, measure_bursts
from edgemeter.reports.repeats import (
    find_duplicate_files,
    measure_redelivery,
    find_file_overlaps,
)
from tests.support.inputs import make_df
from tests.support.results import assert_rows

START = datetime(2024, 3, 10)
REQUEST_SCHEMA = "domain string, ts timestamp_ntz, bytes bigint"
DAILY_USAGE_SCHEMA = (
    "domain string, usage_date date, bytes_out bigint, request_count bigint"
)


def time_after_start(**duration: float) -> datetime:
    return START + timedelta(**duration)


def date_after_start(days: int) -> date:
    return time_after_start(days=days).date()


def test_empty_slots_rank_between_negative_and_positive_byte_counts(spark):
    twenty_slot_period = Period.between(
        START, time_after_start(minutes=100, seconds=-1)
    )
    bytes_by_domain = {
        "all negative": range(-20, 0),
        "one empty": range(-19, 0),
        "one burst": (-4, 9),
    }
    rows = [
        (domain, time_after_start(minutes=5 * slot), size)
        for domain, sizes in bytes_by_domain.items()
        for slot, size in enumerate(sizes)
    ]
    assert_rows(
        measure_bursts(make_df(spark, REQUEST_SCHEMA, *rows), twenty_slot_period),
        ("all negative", -2, -1, 20, -2),
        ("one empty", -1, 0, 19, -1),
        ("one burst", 0, 9, 2, 9),
    )


def test_busiest_window_spans_buckets_and_breaks_ties_by_earliest_time(spark):
    bytes_by_offset = {3540: 1, 3541: 2, 3599: 4, 3600: 8, 3600.9: 16, 7200: 32}
    rows = [
        ("a", time_after_start(seconds=offset), size)
        for offset, size in bytes_by_offset.items()
    ]
    requests_df = make_df(spark, REQUEST_SCHEMA, *rows, *[rows[-1]] * 3)
    assert_rows(
        find_busiest_windows(requests_df), ("a", time_after_start(hours=1), 4, 30)
    )


def test_lag_percentiles_use_nearest_rank(spark):
    rows = [
        (None, START, time_after_start(seconds=lag + 0.9), 1) for lag in range(-1, 20)
    ]
    schema = "edge string, ts timestamp_ntz, delivered_at timestamp_ntz, bytes bigint"
    lag_df = measure_delivery_lag(
        make_df(spark, schema, *rows), closes_at=time_after_start(seconds=18)
    )
    assert_rows(lag_df, (None, 21, 9, 18, 19, 2, 2))


def test_detects_leading_and_trailing_gaps_and_does_not_flag_short_gaps(spark):
    rows = [("e1", time_after_start(hours=hour, minutes=59)) for hour in (2, 4, 8)] * 10
    eleven_hour_period = Period.between(START, time_after_start(hours=11, seconds=-1))
    assert_rows(
        find_log_gaps(
            make_df(spark, "edge string, ts timestamp_ntz", *rows), eleven_hour_period
        ),
        ("e1", START, 2, 20.0, True),
        ("e1", time_after_start(hours=3), 1, 10.0, False),
        ("e1", time_after_start(hours=5), 3, 30.0, True),
        ("e1", time_after_start(hours=9), 2, 20.0, True),
    )


def test_edge_with_no_logs_all_month_has_single_gap(spark):
    rows = [("e1", datetime(2024, 2, 28, hour)) for hour in range(24)] * 30
    gaps_df = find_log_gaps(
        make_df(spark, "edge string, ts timestamp_ntz", *rows), BILLING_MONTH
    )
    assert_rows(gaps_df, ("e1", datetime(2024, 3, 1), 744, 30.0 * 744, True))


def test_redelivery_count_is_capped_at_max_occurrences_in_any_earlier_file(spark):
    schema = "file_name string, delivered_at timestamp_ntz, line string, domain string, bytes long"
    lines_df = make_df(
        spark, schema, *((name, START, "line", "d", 10) for name in "abbcc")
    )
    assert_rows(find_file_overlaps(lines_df), ("b", "a", 1, 10), ("c", "a", 2, 20))
    assert_rows(measure_redelivery(lines_df), ("d", 5, 50, 3, 30))


def test_only_identical_files_are_duplicates_but_all_redelivered_lines_are_counted(
    spark,
):
    files = {
        "z-first": "aab",
        "copy": "aab",
        "shuffled": "aba",
        "cut": "a",
        "longer": "aaab",
    }
    rows = [
        (
            name,
            line_no * (file_index + 1),
            time_after_start(hours=file_index),
            line,
            "d",
            10 if line == "a" else 1,
        )
        for file_index, (name, lines) in enumerate(files.items())
        for line_no, line in enumerate(lines)
    ]
    schema = """
        file_name string, line_no bigint, delivered_at timestamp_ntz, line string,
        domain string, bytes bigint
    """
    lines_df = make_df(spark, schema, *rows)
    assert_rows(find_duplicate_files(lines_df), ("copy", "z-first", 3, 0, 0))
    assert_rows(measure_redelivery(lines_df), ("d", 14, 104, 10, 73))
    assert_rows(
        find_file_overlaps(lines_df),
        *((name, "z-first", 3, 21) for name in ("copy", "shuffled", "longer")),
        ("cut", "z-first", 1, 10),
    )
