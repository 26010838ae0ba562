"""End-to-end tests for billing an input folder. The malformed log lines are synthetic."""

from pathlib import Path

import pytest

from edgemeter import errors
from edgemeter.period import Period
from edgemeter.plans.billing import (
    BillingRun,
    OnFatalLine,
    RunOptions,
    resume_billing,
    run_billing,
    write_usage_snapshot,
)
from edgemeter.sinks.run_folder import RunFolder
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
    to_multiset,
    charges,
    file_contents,
)

PERIOD_BOUNDS = ("2024-3-8T0:0:0Z", "2024-03-21T23:59:59Z")
SHORT_ROW = make_log_line(size=1000).rpartition("\t")[0]
VALID_LINES = (
    "#Version: 1.0",
    make_log_line("2024-03-08 00:00:00", 1),
    make_log_line("2024-03-21 23:59:59", 2),
    make_log_line("2024-03-07 23:59:59", 4),
    make_log_line("2024-03-22 00:00:00", "-"),
    make_log_line("2024-3-10 2:30:0", 16, status="404"),
    *[make_log_line(size=32)] * 2,
    make_log_line(size=10, country="US"),
    make_log_line(size=-5, country='"NA"'),
    make_log_line(size=0, country='"JP"'),
    make_log_line(size=7, domain="twice.example", country='"NZ"'),
    make_log_line(size=9, domain="A.example"),
    SHORT_ROW,
)
LINES_WITH_ERRORS = (make_log_line(size=100), "", "", make_log_line(size="-"))
VALID_LINE_CHARGES = {
    ("p-a", "North America"): (83, 5),
    ("p-a", "None"): (10, 1),
    ("p-a", "EMEA"): (-5, 1),
    ("p-a", "Japan"): (0, 1),
    ("p-1", "Australia"): (7, 1),
    ("p-2", "Australia"): (7, 1),
}
ALL_CHARGES = VALID_LINE_CHARGES | {("p-a", "North America"): (183, 6)}


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    logs = {"cdnedge_sound.gz": VALID_LINES, "cdnedge faulty.gz": LINES_WITH_ERRORS}
    non_log_files = dict.fromkeys(("cdnedge.gz.tmp", "other.gz"), LINES_WITH_ERRORS)
    return write_input_folder(
        tmp_path_factory.mktemp("input"), logs | non_log_files, [*REGISTRY, "x\t1"]
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_run_writes_quarantine_snapshot_and_events(spark, input_dir, output):
    write_files(output / "events", {"older.txt": ["an event of an earlier run"]})
    events = run_billing(spark, input_dir, str(output), *PERIOD_BOUNDS)

    assert charges(events) == ALL_CHARGES
    assert_distinct_uuids(events)
    lines = [
        line
        for part in output.glob("events/*.txt")
        for line in part.read_text().splitlines()
    ]
    assert len(lines) == 16 * len(REGISTRY)
    idle_events = [
        line.split("\t") for line in lines if "idle.example" in line and "Japan" in line
    ]
    assert [fields[2:3] + fields[4:] for fields in idle_events] == [
        ["", "idle.example", "CDN", *PERIOD_BOUNDS, "Japan", "", "0"]
    ] * 2
    snapshot = spark.read.parquet(str(output / "output-files"))
    assert_rows(
        snapshot.selectExpr(
            "account_ref", "bytes_by_region.Australia", "size(requests_by_region)"
        ),
        *(("1", 0, 8), ("2", 7, 8), ("3", 7, 8), ("4", 0, 8)),
    )
    assert_rows(
        spark.read.parquet(str(output / "quarantine")),
        ("cdnedge_sound.gz", "short_row", SHORT_ROW, 1),
        ("cdnedge faulty.gz", "blank_line", "", 2),
        ("cdnedge faulty.gz", "bad_bytes", LINES_WITH_ERRORS[-1], 1),
        ("domains_map.tsv", "short_row", "x\t1", 1),
    )


def test_noon_to_noon_day_bills_active_and_idle_domains(spark, tmp_path, output):
    project_by_domain = {
        "early": "p1",
        "192.0.2.7": "p2",
        "shop": "p3",
        "idle": "p3",
        "quiet": "p4",
    }
    registry = [
        f"{domain}\t1\tnull\t{project}" for domain, project in project_by_domain.items()
    ]
    lines = [
        make_log_line("2015-03-30 11:57:38", 21_117, "early"),
        *[make_log_line("2015-03-30 12:05:39", 6_971, "192.0.2.7")] * 13,
        *[make_log_line("2015-03-30 12:08:00", 1_548, "shop")] * 6,
    ]
    folder = write_input_folder(tmp_path / "input", {"cdnedge.gz": lines}, registry)
    day_bounds = ("2015-03-30T12:00:00Z", "2015-03-31T12:00:00Z")

    events = run_billing(spark, folder, str(output / "forward"), *day_bounds)
    expected_charges = {
        ("p2", "North America"): (90_623, 13),
        ("p3", "North America"): (9_288, 6),
    }
    assert (events.count(), charges(events)) == (80, expected_charges)
    reversed_events = run_billing(
        spark, folder, str(output / "reversed"), *day_bounds[::-1]
    )
    assert (reversed_events.count(), charges(reversed_events)) == (80, {})


@pytest.mark.parametrize("taken", ["output-files", "revisions"])
def test_run_fails_before_writing_if_snapshot_folder_exists(
    spark, input_dir, output, taken
):
    (output / taken).mkdir(parents=True)
    write_files(output / "events", {"older.txt": ["an event of an earlier run"]})
    files_before = file_contents(output)
    with pytest.raises(errors.SnapshotExistsError):
        run_billing(spark, input_dir, str(output), *PERIOD_BOUNDS)
    assert file_contents(output) == files_before


def test_existing_snapshot_is_not_overwritten(spark, awkward_dir, output):
    write_usage_snapshot(spark, awkward_dir, output_dir=str(output))
    files_before = file_contents(output)
    with pytest.raises(errors.SnapshotExistsError):
        write_usage_snapshot(spark, awkward_dir, output_dir=str(output))
    assert file_contents(output) == files_before


@pytest.mark.parametrize("missing", range(4))
def test_missing_argument_is_rejected(spark, input_dir, output, missing):
    arguments = [input_dir, str(output), *PERIOD_BOUNDS]
    arguments[missing] = None
    with pytest.raises(errors.InvalidArgumentError):
        run_billing(spark, *arguments)
    assert not output.exists()


def test_country_map_file_is_required_unless_using_builtin_map(spark, tmp_path, output):
    files = {"domains_map.tsv": REGISTRY, "cdnedge.gz": [make_log_line(country='"BR"')]}
    folder = write_files(tmp_path / "input", files)
    with pytest.raises(errors.InvalidArgumentError, match="country_map.tsv"):
        run_billing(spark, folder, str(output), *PERIOD_BOUNDS)
    events = run_billing(
        spark, folder, str(output), *PERIOD_BOUNDS, RunOptions(builtin_countries=True)
    )
    assert charges(events) == {("p-a", "South America"): (1, 1)}


def test_files_in_skip_list_are_not_read(spark, tmp_path, output):
    files = {"cdnedge.gz": [make_log_line()], "skip.txt": ["cdnedge_damaged.gz"]}
    folder = write_input_folder(tmp_path / "input", files)
    Path(folder, "cdnedge_damaged.gz").write_bytes(b"not gzip")
    options = RunOptions(skip_list=f"{folder}/skip.txt")
    events = run_billing(spark, folder, str(output), *PERIOD_BOUNDS, options)
    assert charges(events) == {("p-a", "North America"): (1, 1)}


@pytest.mark.parametrize(
    ("files", "reason"),
    [
        ({"other.gz": [make_log_line()]}, "no_logs"),
        ({"cdnedge.gz": [make_log_line(uri="/")]}, "no_requests"),
    ],
)
def test_billing_zero_usage_requires_allow_empty(
    spark, tmp_path, output, files, reason
):
    folder = write_input_folder(tmp_path / "input", files)
    with pytest.raises(errors.NothingToBillError) as exc_info:
        run_billing(spark, folder, str(output), *PERIOD_BOUNDS)
    assert exc_info.value.reason == reason and not output.exists()
    events = run_billing(
        spark, folder, str(output), *PERIOD_BOUNDS, RunOptions(allow_empty=True)
    )
    assert to_multiset(events.select("value")) == {(0,): 16 * len(REGISTRY)}


def test_log_file_name_with_colon_is_rejected(spark, tmp_path, output):
    folder = write_input_folder(
        tmp_path / "input", {"cdnedge_12:00.gz": [make_log_line()]}
    )
    with pytest.raises(errors.InvalidArgumentError, match="colon"):
        run_billing(spark, folder, str(output), *PERIOD_BOUNDS)


def test_unattributed_lines_are_billed_if_placeholder_domain_is_registered(
    spark, tmp_path, output
):
    registry = ["Invalid/Error\t0\tnull\tpé"]
    folder = write_input_folder(
        tmp_path / "input", {"cdnedge.gz": VALID_LINES}, registry
    )
    events = run_billing(
        spark, folder, str(output), *PERIOD_BOUNDS, RunOptions(OnFatalLine.ABORT)
    )
    assert charges(events) == {("pé", "None"): (0, 1)}


def test_stable_ids_match_across_snapshot_formats(spark, input_dir, output):
    def run_with_format(file_format):
        options = RunOptions(stable_ids=True, snapshot_format=file_format)
        return to_multiset(
            run_billing(
                spark, input_dir, str(output / file_format), *PERIOD_BOUNDS, options
            )
        )

    assert run_with_format("json") == run_with_format("parquet")


def test_abort_mode_reports_reason_and_writes_nothing(spark, input_dir, output):
    with pytest.raises(
        errors.FatalLogLineError, match="(blank_line|bad_bytes) in cdnedge faulty"
    ):
        run_billing(
            spark, input_dir, str(output), *PERIOD_BOUNDS, RunOptions(OnFatalLine.ABORT)
        )
    assert not output.exists()


def test_skip_files_mode_excludes_files_with_fatal_lines(spark, input_dir, output):
    events = run_billing(
        spark,
        input_dir,
        str(output),
        *PERIOD_BOUNDS,
        RunOptions(OnFatalLine.SKIP_FILES),
    )
    assert charges(events) == VALID_LINE_CHARGES
    skipped_files = spark.read.parquet(str(output / "skipped-files")).collect()
    assert skipped_files == [("cdnedge faulty.gz", 3, ["bad_bytes", "blank_line"])]


def test_resume_reuses_snapshot_and_publishes_events_exactly_once(
    spark, input_dir, output
):
    BillingRun(spark, input_dir, str(output), Period(*PERIOD_BOUNDS)).meter()
    write_files(output / "events", {"part-0.txt": ["half an ev"], "_SUCCESS": []})
    snapshot_files = file_contents(output / "output-files")
    with pytest.raises(errors.IncompleteOutputError):
        RunFolder(Location(spark, output)).events()

    missing_dir = str(Path(input_dir, "no-longer-there"))
    events = resume_billing(spark, missing_dir, str(output), *PERIOD_BOUNDS)
    assert (charges(events), events.count()) == (ALL_CHARGES, 16 * len(REGISTRY))
    assert file_contents(output / "output-files") == snapshot_files

    published_files = file_contents(output)
    resume_billing(spark, missing_dir, str(output), *PERIOD_BOUNDS)
    with pytest.raises(errors.PeriodMismatchError):
        resume_billing(
            spark, input_dir, str(output), PERIOD_BOUNDS[0], "2024-03-22T00:00:00Z"
        )
    assert file_contents(output) == published_files


def test_resume_ignores_partial_snapshot_and_stale_events(spark, input_dir, output):
    with interrupt_before_marker("output-files"), pytest.raises(SimulatedCrash):
        run_billing(spark, input_dir, str(output), *PERIOD_BOUNDS)
    write_files(output / "output-files", {"part-0.parquet": ["cut off"]})
    write_files(
        output / "events", {"_published.json": ['{"snapshot_id": "an earlier one"}']}
    )
    assert (
        charges(resume_billing(spark, input_dir, str(output), *PERIOD_BOUNDS))
        == ALL_CHARGES
    )


def test_resume_does_not_overwrite_unrecognized_snapshot_folder(
    spark, input_dir, output
):
    write_files(output / "output-files", {"part-0.parquet": ["someone else's"]})
    files_before = file_contents(output)
    with pytest.raises(errors.SnapshotExistsError):
        resume_billing(spark, input_dir, str(output), *PERIOD_BOUNDS)
    assert file_contents(output) == files_before
