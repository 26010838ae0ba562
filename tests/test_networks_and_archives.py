"""Tests for billing with custom log prefixes and host suffixes, and the audit and archive commands."""

import shutil

import pytest

from edgemeter import settings
from edgemeter.cli import main
from edgemeter.defaults import BILLING_MONTH
from edgemeter.operators.logs import with_domain
from edgemeter.plans.billing import RunOptions
from edgemeter.plans.inputs import BillingInput
from edgemeter.plans.log_archive import LogArchive
from edgemeter.plans.networks import Network, bill_networks
from edgemeter.sinks.run_folder import RunFolder
from edgemeter.storage.location import Location
from tests.support.faults import SimulatedCrash, interrupt_after_marker
from tests.support.inputs import make_df, make_log_line, write_files, write_input_folder
from tests.support.results import assert_rows, charges, file_contents
from tests.support.work import rows_read

PERIOD_ARGS = ["--start", "2024-03-01T00:00:00Z", "--end", "2024-03-31T23:59:59Z"]
EXPECTED_CHARGES = {("p-a", "North America"): (5, 1)}


def run(command: str, input_dir, output_dir, *options: str) -> int:
    return main([command, "-i", str(input_dir), "-o", str(output_dir), *options])


def read_billed_charges(spark, run_dir) -> dict:
    return charges(RunFolder(Location(spark, run_dir)).events())


def test_wrong_prefix_or_suffix_fails_without_creating_output(spark, tmp_path):
    logs = {"own_1.gz": [make_log_line(size=5, uri="/a.example.own.test/")]}
    input_dir = write_input_folder(tmp_path / "input", logs)
    output_dir = tmp_path / "output"
    assert (
        run(
            "backfill",
            input_dir,
            output_dir,
            "--first-start",
            PERIOD_ARGS[1],
            "--days",
            "1",
        )
        == 1
    )
    assert run("bill", input_dir, output_dir, *PERIOD_ARGS, "--log-prefix=own") == 1
    assert not output_dir.exists()
    assert (
        run(
            "bill",
            input_dir,
            output_dir,
            *PERIOD_ARGS,
            "--log-prefix=own",
            "--host-suffix=own.test",
        )
        == 0
    )
    assert read_billed_charges(spark, output_dir) == EXPECTED_CHARGES

    network_args = ["--network", "own", "OWN.TEST", "--network", "own", "own.test"]
    assert (
        run("bill-networks", input_dir, tmp_path / "each", *PERIOD_ARGS, *network_args)
        == 0
    )
    (network_dir,) = (tmp_path / "each").iterdir()
    assert network_dir.name == Network("own", "own.test").folder_name
    assert read_billed_charges(spark, network_dir) == EXPECTED_CHARGES


def get_billing_outcomes(
    spark, base_dir, lines: list[str], *hosts: str, **options
) -> list[str]:
    input_dir = write_input_folder(base_dir / "input", {"cdnedge.gz": lines})
    networks = [Network("cdnedge", host) for host in hosts]
    usage_df = bill_networks(
        spark,
        input_dir,
        str(base_dir / "output"),
        BILLING_MONTH,
        networks,
        RunOptions(**options),
    )
    outcome_by_host = {row.host_suffix: row.outcome for row in usage_df.collect()}
    return [outcome_by_host[host] for host in hosts]


def test_require_requests_stops_scanning_after_first_match(spark, tmp_path):
    logs = {f"cdnedge_{i}.gz": [make_log_line()] for i in range(6)}
    input_location = Location(spark, write_input_folder(tmp_path, logs))
    task_per_file_conf = {"spark.sql.files.maxPartitionBytes": "1"}
    with settings.overridden(spark, task_per_file_conf), rows_read(
        spark
    ) as scan_row_counts:
        BillingInput.from_folder(input_location).require_requests()
    assert scan_row_counts == [1]


def test_absent_hosts_are_rejected_without_rescanning_logs(spark, tmp_path):
    lines = [make_log_line()] * 1000
    hosts = ("cdnedge.test", "other.test", "CDNEDGE.TEST")
    with rows_read(spark) as scan_row_counts:
        outcomes = get_billing_outcomes(spark, tmp_path, lines, *hosts)
    assert outcomes == ["published", "no_requests", "no_requests"]
    assert sum(scan_row_counts) < 2 * len(lines)


# The malformed lines are synthetic test data.
@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        ([], ["no_logs", "no_logs"]),
        (["", "#own.test"], ["no_requests", "no_requests"]),
        ([make_log_line("2020-01-01 0:0:0")], ["published", "no_requests"]),
        (
            [make_log_line(), make_log_line(size="-", uri="/a.own.test/")],
            ["published", "no_requests"],
        ),
        (
            [
                make_log_line("2020-01-01 0:0:0"),
                make_log_line("2020-01-01 0:0:0", uri="/a-own_test/"),
            ]
            * 2,
            ["published", "published"],
        ),
    ],
)
def test_network_billing_requires_valid_request_from_any_date(
    spark, tmp_path, lines, expected
):
    assert (
        get_billing_outcomes(spark, tmp_path, lines, "cdnedge.test", "own.test")
        == expected
    )


def test_allow_empty_publishes_bill_for_absent_host(spark, tmp_path):
    outcomes = get_billing_outcomes(
        spark, tmp_path, [make_log_line()], "cdnedge.test", "own.test", allow_empty=True
    )
    assert outcomes == ["published", "published"]


def test_extracts_domain_with_custom_pattern(spark):
    df = with_domain(
        make_df(spark, "uri string", ("/x?site=a",), ("/x",)), r"site=(\w+)"
    )
    assert_rows(df.select("domain"), ("a",), (None,))


def test_audit_detects_late_log_without_modifying_run(spark, tmp_path):
    input_dir = write_input_folder(
        tmp_path / "input", {"cdnedge_1.gz": [make_log_line(size=5)]}
    )
    run("bill", input_dir, tmp_path / "run", *PERIOD_ARGS)
    write_files(tmp_path / "input", {"cdnedge_2.gz": [make_log_line(size=0)]})
    files_before = file_contents(tmp_path / "run")
    assert (
        run(
            "audit",
            input_dir,
            tmp_path / "audit",
            *PERIOD_ARGS,
            f"--run={tmp_path / 'run'}",
        )
        == 0
    )
    findings_df = spark.read.parquet(str(tmp_path / "audit" / "findings"))
    charge_key = ("p-a", "a.example", "null", "requestCount", "North America")
    assert_rows(findings_df, (*charge_key, 2, 1, 1, 1, 1, "snapshot"))
    assert file_contents(tmp_path / "run") == files_before


def test_archive_redacts_pii_is_idempotent_and_preserves_charges(spark, tmp_path):
    lines = ["#Version", "", make_log_line(size=5, cookie="made-up") + "\textra"]
    input_dir = write_files(tmp_path / "input", {"cdnedge.gz": lines})
    output_dir = tmp_path / "archive"
    with interrupt_after_marker(), pytest.raises(SimulatedCrash):
        run("archive", input_dir, output_dir)
    assert run("archive", input_dir, output_dir) == 0
    archive = LogArchive(Location(spark, output_dir))
    redacted_fields = dict.fromkeys(
        ("client_ip", "referer", "user_agent", "cookie"), "-"
    )
    assert_rows(
        archive.read().select("line"), (make_log_line(size=5, **redacted_fields),)
    )
    assert_rows(archive.report(), ("cdnedge.gz", 1, 2))
    restored_dir = write_input_folder(
        shutil.copytree(output_dir / "logs", tmp_path / "restored"), {}
    )
    run("bill", restored_dir, tmp_path / "run", *PERIOD_ARGS)
    assert read_billed_charges(spark, tmp_path / "run") == EXPECTED_CHARGES
