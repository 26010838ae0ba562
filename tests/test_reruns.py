"""Tests for backfilling missed periods and rebilling closed periods."""

import pytest
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH
from edgemeter.errors import (
    FatalLogLineError,
    InvalidArgumentError,
    IncompleteOutputError,
)
from edgemeter.plans.backfill import backfill
from edgemeter.plans.billing import OnFatalLine, RunOptions, resume_billing, run_billing
from edgemeter.plans.inputs import BillingInput
from edgemeter.plans.rebill import rebill_from_logs
from edgemeter.storage.location import Location
from tests.support.faults import SimulatedCrash, interrupt_before_marker
from tests.support.inputs import (
    REGISTRY,
    make_log_line,
    write_files,
    write_input_folder,
)
from tests.support.results import (
    assert_distinct_uuids,
    assert_rows,
    charges,
    file_contents,
)

NOON = "2024-03-09T12:00:00Z"
MONTH_BOUNDS = (BILLING_MONTH.start_date, BILLING_MONTH.end_date)


def test_backfill_bills_boundary_second_twice_and_skips_completed_days(spark, tmp_path):
    def run_backfill(days):
        source = BillingInput.from_folder(Location(spark, tmp_path / "input"))
        return backfill(source, Location(spark, tmp_path / "output"), NOON, days)

    lines = [
        make_log_line("2024-03-10 11:59:59", 1),
        make_log_line("2024-03-10 12:00:00", 2),
    ]
    write_input_folder(tmp_path / "input", {"cdnedge_1.gz": lines})
    run_backfill(days=1)
    first_day_files = file_contents(tmp_path / "output")
    write_files(
        tmp_path / "input", {"cdnedge_2.gz": [make_log_line("2024-03-10 12:00:00", 4)]}
    )
    events_df = run_backfill(days=3)

    assert first_day_files.items() < file_contents(tmp_path / "output").items()
    assert events_df.count() == 3 * 16 * len(REGISTRY)
    assert_distinct_uuids(events_df)
    assert_rows(
        events_df.filter("metric = 'bandwidthOut'")
        .groupBy("end_date")
        .agg(F.sum("value")),
        ("2024-03-10T12:00:00Z", 3),
        ("2024-03-11T12:00:00Z", 6),
        ("2024-03-12T12:00:00Z", 0),
    )
    completed_files = file_contents(tmp_path / "output")
    run_backfill(days=3)
    assert file_contents(tmp_path / "output") == completed_files
    with pytest.raises(InvalidArgumentError):
        run_backfill(days=0)


@pytest.fixture
def billed(spark, tmp_path):
    """Bill 10 bytes, add a late log with a -3 byte correction, and return the run's arguments."""
    input_dir = write_input_folder(
        tmp_path / "input", {"cdnedge_1.gz": [make_log_line(size=10)]}
    )
    billing_args = (spark, input_dir, str(tmp_path / "output"), *MONTH_BOUNDS)
    run_billing(*billing_args)
    write_files(tmp_path / "input", {"cdnedge_late.gz": [make_log_line(size=-3)]})
    return billing_args


def assert_adjusted(adjustments_df):
    actual_df = adjustments_df.select(
        "metric", "first_value", "final_value", "adjustment"
    )
    assert_rows(actual_df, ("bandwidthOut", 10, 7, -3), ("requestCount", 1, 2, 1))


def test_rebill_replaces_events_and_reports_adjustments(billed):
    assert_adjusted(rebill_from_logs(*billed))
    assert_rows(rebill_from_logs(*billed))
    events_df = resume_billing(*billed)
    assert charges(events_df) == {("p-a", "North America"): (7, 2)}
    assert events_df.count() == 16 * len(REGISTRY)


def test_rebill_requires_completed_run(spark, tmp_path):
    with pytest.raises(IncompleteOutputError):
        rebill_from_logs(
            spark,
            write_input_folder(tmp_path, {}),
            str(tmp_path / "output"),
            *MONTH_BOUNDS
        )
    assert not (tmp_path / "output").exists()


def test_rebill_rejects_input_with_only_late_logs(spark, billed, tmp_path):
    late_logs = {"cdnedge_late.gz": [make_log_line(domain="twice.example")]}
    with pytest.raises(InvalidArgumentError, match="a.example has fewer requests"):
        rebill_from_logs(
            spark, write_input_folder(tmp_path / "late", late_logs), *billed[2:]
        )
    assert charges(resume_billing(*billed)) == {("p-a", "North America"): (10, 1)}


def test_interrupted_rebill_reports_adjustments_on_retry(billed):
    with interrupt_before_marker("events"), pytest.raises(SimulatedCrash):
        rebill_from_logs(*billed)
    assert_adjusted(rebill_from_logs(*billed))


def test_rebill_applies_fatal_line_policy(spark, billed, tmp_path):
    write_files(
        tmp_path / "input", {"cdnedge_faulty.gz": [make_log_line(size=100), ""]}
    )
    with pytest.raises(FatalLogLineError):
        rebill_from_logs(*billed, RunOptions(OnFatalLine.ABORT))
    assert_adjusted(rebill_from_logs(*billed, RunOptions(OnFatalLine.SKIP_FILES)))
    quarantine_df = spark.read.parquet(
        str(tmp_path / "output/revisions/0001/quarantine")
    )
    assert_rows(quarantine_df, ("cdnedge_faulty.gz", "blank_line", "", 1))
