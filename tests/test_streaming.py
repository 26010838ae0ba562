"""Tests for the streaming jobs. Jobs restart from their checkpoint after each file delivery."""

import os
from contextlib import AbstractContextManager
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from edgemeter import settings
from edgemeter.defaults import BILLING_DAY, BILLING_MONTH
from edgemeter.errors import OutOfOrderFeedError, PeriodMismatchError
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.location import Location
from edgemeter.streaming.alerts import UsageAlerts
from edgemeter.streaming.closing import MonthlyClose
from edgemeter.streaming.deduplication import DeduplicatedUsage
from edgemeter.streaming.job import StreamJob, read_stream
from edgemeter.streaming.routing import LineRouter
from edgemeter.streaming.totals import BillingTotals, HourlyUsage
from edgemeter.streaming.visits import ClientVisits
from tests.support import inputs
from tests.support.faults import interrupt_after_marker, interrupt_before_marker
from tests.support.inputs import (
    COUNTRIES,
    REGISTRY,
    make_feed_record,
    make_log_line,
    make_numbered_rows,
)
from tests.support.results import assert_rows, charges, file_contents
from tests.support.work import rows_read

STATE_PARTITIONS = 2


class Inbox:
    def __init__(self, job: StreamJob, base_dir, table: str) -> None:
        self._job = job
        self._folder = base_dir / "inbox"
        self._table = table
        self._folder.mkdir()

    def deliver(self, *rows: dict, fault: AbstractContextManager | None = None) -> None:
        """Write a new input file and run the job. If `fault` is given, inject it once, then retry."""
        file_name = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            inputs.make_arrow_table(self._table, rows), self._folder / file_name
        )
        stream_df = read_stream(self._job.output.spark, str(self._folder), self._table)
        if fault is not None:
            with fault, pytest.raises(StreamingQueryException):
                self._job.catch_up(stream_df)
        self._job.catch_up(stream_df)


@pytest.fixture
def output(spark, tmp_path):
    return Location(spark, tmp_path / "output")


@pytest.fixture
def warehouse(spark, tmp_path):
    tables = {
        "registry_lines": make_numbered_rows(REGISTRY),
        "country_lines": make_numbered_rows(COUNTRIES),
    }
    return Warehouse(spark, inputs.write_warehouse(tmp_path / "warehouse", **tables))


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"2024-03-10 {time}")


def make_request(record_id: int, time: str, size: int = 1, **overrides) -> dict:
    return make_feed_record(record_id, str(at(time)), size, **overrides)


def test_totals_count_lines_exactly_once_regardless_of_lateness(
    warehouse, output, tmp_path
):
    dimensions = (warehouse.registrations(), warehouse.countries())
    job = BillingTotals(output, BILLING_MONTH, *dimensions, STATE_PARTITIONS)
    inbox = Inbox(job, tmp_path, "log_lines")
    has_requests = "request_count > 0"

    initial_lines = [
        make_log_line("2024-03-31 23:59:59", 5),
        make_log_line("2099-01-01 0:0:0"),
    ]
    inbox.deliver(
        *make_numbered_rows(initial_lines, file_name="cdnedge_1.gz"),
        *make_numbered_rows(initial_lines, file_name="stray"),
    )
    assert_rows(job.result().filter(has_requests).select("bytes_out"), (5,))

    late_lines = [
        make_log_line("2024-03-01 0:0:0", -7),
        make_log_line(size=3, domain="twice.example"),
    ]
    inbox.deliver(
        *make_numbered_rows(late_lines, file_name="cdnedge_2.gz"),
        fault=interrupt_after_marker(),
    )
    totals_df = (
        job.result()
        .filter(has_requests)
        .select("registry_line_no", "bytes_out", "request_count")
    )
    assert_rows(totals_df, (1, -2, 2), (2, 3, 1), (3, 3, 1))
    assert job.result().count() == 8 * len(REGISTRY)


def test_totals_reject_restart_with_different_period(warehouse, output, tmp_path):
    def make_totals_job(period):
        return BillingTotals(
            output, period, warehouse.registrations(), warehouse.countries(), 1
        )

    Inbox(make_totals_job(BILLING_MONTH), tmp_path, "log_lines").deliver()
    stream_df = read_stream(output.spark, str(tmp_path / "inbox"), "log_lines")
    with pytest.raises(PeriodMismatchError):
        make_totals_job(BILLING_DAY).catch_up(stream_df)


def test_router_recovers_from_crash_between_table_writes(warehouse, output, tmp_path):
    job = LineRouter(output, warehouse.countries())
    lines = make_numbered_rows(
        ["#Version", make_log_line(size=4), make_log_line(size="-")],
        file_name="cdnedge.gz",
    )
    Inbox(job, tmp_path, "log_lines").deliver(
        *lines, fault=interrupt_before_marker("quarantine")
    )
    assert_rows(
        job.result().drop("file_name"),
        (2, "request", at("12:00"), "a.example", "North America", 4),
        (3, "bad_bytes", None, None, None, None),
    )
    assert_rows(job.quarantine.read().select("line"), (make_log_line(size="-"),))


def test_hourly_usage_counts_on_time_requests_and_quarantines_late_or_future_ones(
    warehouse, output, tmp_path
):
    job = HourlyUsage(output, warehouse.countries(), STATE_PARTITIONS)
    inbox = Inbox(job, tmp_path, "access_log")
    now = at("04:59:59")
    inbox.deliver(
        make_feed_record(0, "1969-12-31 20:10:00", 32),
        make_request(1, "02:00:00", 1),
        make_request(2, "06:59:59", 2, received_at=now),
        make_feed_record(3, "2099-01-01 00:00:00", 4, received_at=now),
    )
    inbox.deliver(
        make_request(4, "02:59:59", 8, received_at=now),
        make_request(5, "02:59:58", 16, received_at=now),
    )
    assert_rows(
        job.result().select("hour_start", "bytes_out", "request_count"),
        (datetime(1969, 12, 31, 20), 32, 1),
        (at("02:00"), 9, 2),
        (at("06:00"), 2, 1),
    )
    assert_rows(job.untimely_requests().select("record_id"), (3,), (5,))


def make_out_of_order_stream(spark, input_dir):
    """Return a stream with one file per micro-batch, with the earliest request in the last file."""
    input_dir.mkdir()
    for i, time in enumerate(("20:00", "21:00", "01:00")):
        path = input_dir / f"{i}.parquet"
        pq.write_table(
            inputs.make_arrow_table("access_log", [make_request(i, time, 4)]), path
        )
        os.utime(path, (10**9 + i,) * 2)
    return read_stream(spark, str(input_dir), "access_log", files_per_batch=1)


def test_hourly_usage_accepts_out_of_order_files(spark, warehouse, output, tmp_path):
    job = HourlyUsage(output, warehouse.countries(), 1)
    stream_df = make_out_of_order_stream(spark, tmp_path / "inbox")
    job.catch_up(stream_df)
    assert len(job.flows(stream_df)) == 1
    assert_rows(
        job.result().select("hour_start"), *zip(map(at, ("01:00", "20:00", "21:00")))
    )


def test_out_of_order_batch_is_rejected_before_commit(spark, output, tmp_path):
    stream_df = make_out_of_order_stream(spark, tmp_path / "inbox")
    for job in (
        ClientVisits(output / "visits", 1),
        UsageAlerts(output / "alerts", [10]),
    ):
        for _ in range(2):
            with pytest.raises(OutOfOrderFeedError):
                job.catch_up(stream_df)
    assert_rows(job.result())


def test_closed_month_is_immutable_and_late_usage_is_carried_forward(
    warehouse, output, tmp_path
):
    def make_batch(time: str, size: int) -> list[dict]:
        delivered_at = datetime.fromisoformat(time)
        return make_numbered_rows(
            [make_log_line(size=size)],
            file_name="cdnedge.gz",
            delivered_at=delivered_at,
        )

    job = MonthlyClose(output, warehouse.registrations(), warehouse.countries())
    inbox = Inbox(job, tmp_path, "log_lines")
    march_bill = job.bill(2024, 3)
    inbox.deliver(*make_batch("2024-04-01 05:59:59", 1))
    assert not march_bill.is_published()
    inbox.deliver(
        *make_batch("2024-04-01 06:00:00", 2), fault=interrupt_before_marker("events")
    )
    published_files = file_contents(march_bill.root.path)
    inbox.deliver(*make_batch("2024-03-11 00:00:00", 4))
    assert file_contents(march_bill.root.path) == published_files
    assert charges(march_bill.events()) == {("p-a", "North America"): (1, 1)}
    active_df = job.result().filter("request_count > 0")
    assert_rows(
        active_df.select("month_start", "bytes_out", "carried_bytes", "closed"),
        (date(2024, 3, 1), 1, 0, True),
        (date(2024, 4, 1), 6, 6, False),
    )


def test_monthly_close_scans_and_aggregates_batch_once(
    spark, warehouse, output, tmp_path
):
    job = MonthlyClose(output, warehouse.registrations(), warehouse.countries())
    domains = [f"{i}.example" for i in range(500)]
    lines = [make_log_line(domain=domain) for domain in domains] * 3
    march_rows = make_numbered_rows(
        lines, file_name="cdnedge.gz", delivered_at=at("13:00")
    )
    april_rows = make_numbered_rows(
        [""], file_name="stray", delivered_at=datetime(2024, 4, 2)
    )
    # This limit forces a size check before the totals are broadcast. Cache scans count batches, not rows.
    conf_overrides = {
        settings.BROADCAST_LIMIT: "1000000",
        "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    }
    with settings.overridden(spark, conf_overrides):
        with rows_read(spark) as scan_row_counts:
            Inbox(job, tmp_path, "log_lines").deliver(*march_rows, *april_rows)
        result_df = job.result()
    assert job.bill(2024, 3).is_published()
    assert scan_row_counts.count(len(march_rows + april_rows)) == 1
    assert not any("/usage/" in path for path in result_df.inputFiles())
    assert result_df.count() == 8 * len(REGISTRY)


def test_any_row_delivered_at_cutoff_closes_month_even_after_crash(
    warehouse, output, tmp_path
):
    job = MonthlyClose(output, warehouse.registrations(), warehouse.countries())
    inbox = Inbox(job, tmp_path, "log_lines")
    march_bill = job.bill(2024, 3)
    inbox.deliver()
    assert_rows(job.result())
    null_delivery_time_rows = make_numbered_rows(
        [make_log_line(size=2), None, ""], file_name="cdnedge.gz", delivered_at=None
    )
    inbox.deliver(*null_delivery_time_rows, *null_delivery_time_rows)
    assert not march_bill.is_published()
    null_file_name_rows = make_numbered_rows(
        [make_log_line()], file_name=None, delivered_at=datetime(2024, 4, 1, 6)
    )
    inbox.deliver(*null_file_name_rows, fault=interrupt_after_marker())
    assert charges(march_bill.events()) == {("p-a", "North America"): (4, 2)}
    assert_rows(
        job.result().select("month_start", "closed").distinct(),
        (date(2024, 3, 1), True),
    )


def test_deduplicates_records_across_restarts(output, tmp_path):
    job = DeduplicatedUsage(output, STATE_PARTITIONS)
    inbox = Inbox(job, tmp_path, "access_log")
    original = make_request(1, "12:00:00", 5, time_taken=float("nan"))
    inbox.deliver(original, original | {"record_id": 2}, fault=interrupt_after_marker())
    inbox.deliver(
        original | {"record_id": 3, "received_at": datetime(2031, 1, 1)},
        original | {"record_id": 4, "cookie": ""},
        original | {"record_id": 5, "ts": original["ts"] + timedelta(microseconds=1)},
    )
    assert_rows(job.result(), (date(2024, 3, 10), "a.example", 15, 3))


def test_alert_fires_once_in_batch_that_reaches_threshold(output, tmp_path):
    def get_alerts():
        return job.result().select("threshold", "record_id", "running_bytes")

    job = UsageAlerts(output, thresholds=(10, 100, 1000))
    inbox = Inbox(job, tmp_path, "access_log")
    inbox.deliver(
        make_request(3, "01:00:00", -9),
        make_request(2, "01:00:00", 4),
        make_request(9, "00:00:00", 6),
    )
    assert_rows(get_alerts(), (10, 2, 10))
    inbox.deliver(
        make_request(4, "02:00:00", 20),
        make_feed_record(5, "2024-02-29 23:59:59", 9, received_at=at("02:00")),
        make_request(6, "03:00:00", 979),
        fault=interrupt_before_marker("running-sums"),
    )
    assert_rows(get_alerts(), (10, 2, 10), (100, 6, 1000), (1000, 6, 1000))


def test_visit_sessions_merge_close_and_extend_across_batches(output, tmp_path):
    def get_visits():
        return job.result().select("first_ts", "last_ts", "request_count", "bytes_out")

    job = ClientVisits(output, STATE_PARTITIONS)
    inbox = Inbox(job, tmp_path, "access_log")
    null_ip_request = make_request(3, "02:00", client_ip=None)
    inbox.deliver(
        make_request(1, "01:30", 1), make_request(2, "02:30", 2), null_ip_request
    )
    assert_rows(
        get_visits(), (at("01:30"), at("01:30"), 1, 1), (at("02:30"), at("02:30"), 1, 2)
    )

    inbox.deliver(
        make_request(4, "02:00", 4, received_at=at("03:00")),
        make_request(5, "03:00:00.000001", 8),
        make_request(6, "20:00", 16),
    )
    inbox.deliver(make_request(7, "20:30", 32), fault=interrupt_after_marker())
    assert_rows(
        get_visits(),
        (at("01:30"), at("02:30"), 3, 7),
        (at("03:00:00.000001"), at("03:00:00.000001"), 1, 8),
        (at("20:00"), at("20:30"), 2, 48),
    )


def test_visits_job_scans_batch_once(spark, output, tmp_path):
    job = ClientVisits(output, 1)
    records = [make_request(i, "12:00") for i in range(100)]
    with rows_read(spark) as scan_row_counts:
        Inbox(job, tmp_path, "access_log").deliver(*records)
    assert sum(scan_row_counts) < 2 * len(records)
    assert_rows(job.result().select("request_count"), (100,))


def test_ordering_check_includes_records_excluded_from_visits(output, tmp_path):
    job = ClientVisits(output, 1)
    inbox = Inbox(job, tmp_path, "access_log")
    duplicate_request = make_request(1, "01:00")
    null_ip_request = make_request(2, "03:00:00.5", client_ip=None)
    inbox.deliver(
        duplicate_request,
        duplicate_request,
        null_ip_request,
        make_request(3, "00:00", received_at=None),
    )
    inbox.deliver()
    inbox.deliver(make_request(4, "00:00", received_at=None))
    files_before = file_contents((output / "visits").path)
    with pytest.raises(OutOfOrderFeedError):
        inbox.deliver(
            make_request(5, "03:00:00.25", uri=None), make_request(6, "04:00")
        )
    assert file_contents((output / "visits").path) == files_before
    assert_rows(job.result().select("first_ts", "request_count"), (at("01:00"), 2))
