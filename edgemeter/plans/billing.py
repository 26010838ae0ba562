"""The billing job, which turns a folder of gzip logs into a usage snapshot and billing events.

A run scans the logs once. It writes `quarantine`, then the snapshot, and then derives the events
from the saved snapshot, so the two are always consistent. See `RunFolder` for the output layout.
"""

import logging
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_DAY
from edgemeter.errors import FatalLogLineError
from edgemeter.operators.joins import join_lookup
from edgemeter.operators.usage import flatten_profile
from edgemeter.period import Period
from edgemeter.plans.inputs import BillingInput, HostObserver, filter_fatal_lines
from edgemeter.sinks.run_folder import RunFolder
from edgemeter.sinks.snapshots import write_snapshot
from edgemeter.sinks.tables import write_table
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.location import Location
from edgemeter.storage.scratch import checkpoint_eagerly, resolve_output_folder

log = logging.getLogger(__name__)


class OnFatalLine(Enum):
    """Error-handling policy for lines whose usage cannot be determined.

    A line is fatal if it is blank, has an invalid timestamp, or is within the period and has an
    unparseable byte count.
    """

    # Quarantine the line and bill the rest.
    QUARANTINE = "quarantine"
    # Raise an error with the reason before writing any output.
    ABORT = "abort"
    # Abort, then retry without the files that contain fatal lines, dropping their valid lines too.
    # These files are listed in the `skipped-files` output table.
    SKIP_FILES = "skip-files"


@dataclass(frozen=True)
class RunOptions:
    """Input and output options for a billing run."""

    on_fatal_line: OnFatalLine = OnFatalLine.QUARANTINE
    # Derive deterministic UUIDs from each event's identity instead of generating random ones.
    stable_ids: bool = False
    # Use the built-in country map instead of requiring one in the input folder.
    builtin_countries: bool = False
    # Path to a text list of log files to skip without opening, such as corrupt files.
    skip_list: str | None = None
    snapshot_format: str = "parquet"
    # Bill zero usage if there are no logs or requests. Empty input usually indicates a wrong
    # folder, prefix or host.
    allow_empty: bool = False


def run_billing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start: str,
    end: str,
    options: RunOptions | None = None,
    watch: HostObserver | None = None,
) -> DataFrame:
    """Bill the period from `start` to `end` inclusive and return the published events.

    Nothing is written if the snapshot folder already exists or the logs contain no requests. Runs
    for different hosts over the same log files can share a `HostObserver` through `watch`.
    """
    run = BillingRun(spark, input_dir, output_dir, Period(start, end), options, watch)
    run.folder.require_unbilled()
    run.meter()
    return run.publish()


def resume_billing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start: str,
    end: str,
    options: RunOptions | None = None,
) -> DataFrame:
    """Resume an interrupted run and return the published events.

    A completed snapshot is reused without reading the input. Published events are also kept, so
    resuming a successful run is a no-op. A snapshot for a different period raises an error.
    """
    run = BillingRun(spark, input_dir, output_dir, Period(start, end), options)
    if run.folder.snapshot(run.period) is None:
        run.meter()
    return run.publish()


class BillingRun:
    """A two-stage billing run: `meter` writes the snapshot and `publish` writes its events."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        period: Period,
        options: RunOptions | None = None,
        watch: HostObserver | None = None,
    ) -> None:
        self.input = Location(spark, input_dir)
        self.folder = RunFolder(Location(spark, output_dir))
        self.period = period
        self.options = options or RunOptions()
        self._watch = watch or HostObserver()

    def meter(self) -> None:
        """Compute and save the snapshot. It is written last, so it marks this stage as complete."""
        self.folder.require_free_for(self.period)
        source = self.read_input()
        snapshot = source.snapshot(self.billable_usage(source, self.folder.root))
        self.folder.save_snapshot(snapshot, self.period, self.options.snapshot_format)

    def publish(self) -> DataFrame:
        self.folder.publish(self.options.stable_ids)
        return self.folder.events()

    def read_input(self) -> BillingInput:
        options = self.options
        return BillingInput.from_folder(
            self.input, options.builtin_countries, options.skip_list
        )

    def billable_usage(self, source: BillingInput, report_dir: Location) -> DataFrame:
        """Aggregate billable usage and report rejected lines and skipped files in `report_dir`."""
        if not self.options.allow_empty:
            source.require_requests(self._watch.absent_hosts())
            source = self._watch.watching(source)
        if self.options.on_fatal_line is OnFatalLine.QUARANTINE:
            usage = billable = checkpoint_eagerly(source.tally(self.period))
        else:
            # Aggregate per file so that a retry does not need to rescan the logs.
            usage = checkpoint_eagerly(source.tally(self.period, "file_name"))
            billable = self._check_strictly(usage, report_dir)
        write_table(source.quarantine(usage), report_dir, "quarantine", replace=True)
        return billable

    def _check_strictly(self, usage: DataFrame, report_dir: Location) -> DataFrame:
        try:
            _abort_on_fatal_line(usage)
        except FatalLogLineError as error:
            if self.options.on_fatal_line is not OnFatalLine.SKIP_FILES:
                raise
            log.warning("Aborted on %s. Billing again without the faulty files.", error)
            skipped_files = write_table(
                _summarize_fatal_lines_by_file(usage),
                report_dir,
                "skipped-files",
                replace=True,
            )
            return join_lookup(usage, skipped_files, "file_name", how="left_anti")
        return usage


def write_usage_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a period's snapshot from the warehouse and return it exploded by region."""
    folder = RunFolder(resolve_output_folder(spark, output_dir, "snapshot"))
    snapshot = Warehouse(spark, data_dir).snapshot(period)
    return flatten_profile(
        write_snapshot(snapshot, folder.snapshot_folder, period).read()
    )


def _abort_on_fatal_line(usage: DataFrame) -> None:
    fatal_row = filter_fatal_lines(usage).first()
    if fatal_row is not None:
        raise FatalLogLineError(
            f"{fatal_row.reason} in {fatal_row.source_file}: {fatal_row.line!r}"
        )


def _summarize_fatal_lines_by_file(usage: DataFrame) -> DataFrame:
    return (
        filter_fatal_lines(usage)
        .groupBy("file_name")
        .agg(
            F.sum("request_count").alias("fatal_lines"),
            F.sort_array(F.collect_set("reason")).alias("reasons"),
        )
    )
