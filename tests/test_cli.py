"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from edgemeter.catalog import QUERIES
from edgemeter.cli import main
from edgemeter.plans.daily_usage import DailyUsageTable
from edgemeter.plans.ingest import LogStore
from edgemeter.sinks.run_folder import RunFolder
from edgemeter.storage.location import Location
from edgemeter.streaming.alerts import UsageAlerts
from tests.support.inputs import (
    make_arrow_table,
    make_feed_record,
    make_log_line,
    write_files,
    write_input_folder,
)
from tests.support.results import assert_rows, charges

PERIOD_ARGS = ["--start", "2024-03-10T00:00:00Z", "--end", "2024-03-11T00:00:00Z"]

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def output(spark, tmp_path):
    return Location(spark, tmp_path / "output")


@pytest.fixture
def folders(tmp_path, output):
    input_dir = write_input_folder(
        tmp_path / "input", {"cdnedge.gz": [make_log_line(size=5)]}
    )
    return ["--input", input_dir, "--output", output.path]


@pytest.mark.parametrize("period", [PERIOD_ARGS[:2], [*PERIOD_ARGS[:3], "2024-03-11"]])
def test_missing_or_malformed_bound_is_a_usage_error(folders, period):
    with pytest.raises(SystemExit) as exc_info:
        main(["bill", *folders, *period])
    assert exc_info.value.code == 2


def test_period_is_billed_once_and_can_be_resumed_and_rebilled(
    folders, output, tmp_path, capsys
):
    assert main(["bill", *folders, *PERIOD_ARGS, "--on-fatal-line", "abort"]) == 0
    assert main(["bill", *folders, *PERIOD_ARGS]) == 1
    assert "exists already" in capsys.readouterr().err
    assert main(["bill", *folders, *PERIOD_ARGS, "--resume"]) == 0
    write_files(tmp_path / "input", {"cdnedge_late.gz": [make_log_line(size=2)]})
    assert main(["rebill", *folders, *PERIOD_ARGS]) == 0
    assert charges(RunFolder(output).events()) == {("p-a", "North America"): (7, 2)}


def test_backfill(folders, output):
    assert (
        main(["backfill", *folders, "--first-start", PERIOD_ARGS[1], "--days", "1"])
        == 0
    )
    events = RunFolder(output / "20240310T000000-20240311T000000").events()
    assert charges(events) == {("p-a", "North America"): (5, 1)}


def test_delivery_is_verified_loaded_and_merged(spark, folders, output, tmp_path):
    empty_input_args = [
        "--input",
        write_files(tmp_path / "empty", {}),
        "--output",
        output.path,
    ]
    assert main(["merge-delivery", *empty_input_args, "--delivery-id", "monday"]) == 1
    assert main(["verify", *folders]) == 0
    assert main(["ingest", *folders]) == 0
    assert main(["merge-delivery", *folders, "--delivery-id", "monday"]) == 0
    assert_rows(
        spark.read.parquet((output / "archives").path), ("cdnedge.gz", True, 1, 1, 5)
    )
    assert_rows(LogStore(output).requests().select("domain", "bytes"), ("a.example", 5))
    daily_usage = DailyUsageTable(output).read()
    assert_rows(daily_usage, (date(2024, 3, 10), "a.example", "North America", 5, 1))


def test_stream(output, tmp_path):
    source_dir = write_files(tmp_path / "inbox", {})
    records = make_arrow_table("access_log", [make_feed_record(7, "2024-03-01", 10**6)])
    pq.write_table(records, f"{source_dir}/1.parquet")
    assert main(["stream", "hourly-usage", "-i", source_dir, "-o", output.path]) == 1
    assert main(["stream", "usage-alerts", "-i", source_dir, "-o", output.path]) == 0
    assert_rows(
        UsageAlerts(output).result().select("record_id", "threshold"), (7, 10**6)
    )


def test_query_validates_and_applies_parameters(spark, awkward_dir, output):
    command = [
        "query",
        "month_to_date_usage",
        "-i",
        awkward_dir,
        "-o",
        output.path,
        "--set",
    ]
    assert main([*command, "period=tomorrow"]) == 1
    assert main([*command, "data_dir=elsewhere"]) == 1
    assert main([*command, f"period={PERIOD_ARGS[1]}/{PERIOD_ARGS[3]}"]) == 0
    dates = spark.read.parquet((output / "result").path).select("usage_date").distinct()
    assert_rows(dates, (date(2024, 3, 10),), (date(2024, 3, 11),))


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(QUERIES)
