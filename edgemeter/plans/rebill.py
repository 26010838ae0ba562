"""Rebilling of a closed period to include late-arriving logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH, DELIVERY_GRACE_PERIOD
from edgemeter.errors import InvalidArgumentError
from edgemeter.functions.times import timestamp_literal
from edgemeter.model import REGIONS
from edgemeter.operators.events import event_value, explode_event_kinds
from edgemeter.operators.usage import (
    PROFILE_MAPS,
    to_profile,
    to_snapshot,
    aggregate_usage,
)
from edgemeter.period import Period
from edgemeter.plans.billing import BillingRun, RunOptions
from edgemeter.sinks.run_folder import RunFolder
from edgemeter.sinks.tables import write_table
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.scratch import checkpoint_eagerly, resolve_output_folder

_ADJUSTMENTS_TABLE = "adjustments"
_ORIGINAL_MAP_COLUMNS = {name: f"first_{name}" for name in PROFILE_MAPS}


def rebill(folder: RunFolder, period: Period, totals: DataFrame) -> DataFrame:
    """Regenerate a billed period's events from new `totals` per domain and region.

    Reuses the originally billed registrations. The new snapshot is saved as a revision alongside
    the earlier ones. Also writes and returns the `adjustments` table: one row per event whose value
    changed, with `first_value`, `final_value` and their difference. Events get new UUIDs so that
    consumers do not treat corrections as duplicates.
    """
    published = folder.require_published(period)
    registrations = published.read().withColumnsRenamed(_ORIGINAL_MAP_COLUMNS)
    comparison = checkpoint_eagerly(to_snapshot(registrations, to_profile(totals)))
    _validate_request_counts_not_decreased(comparison)
    revision = folder.next_revision()
    adjustments = write_table(
        _find_changed_values(comparison),
        revision.root,
        _ADJUSTMENTS_TABLE,
        replace=True,
    )
    revision.save_snapshot(comparison, published.period, published.file_format)
    folder.publish()
    return adjustments


def rebill_from_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start: str,
    end: str,
    options: RunOptions | None = None,
) -> DataFrame:
    """Rebill from a folder of all the period's logs, read as in a billing run with `options`.

    If the previous rebill was interrupted after saving its revision, publish that revision instead
    so that its adjustments are not skipped.
    """
    run = BillingRun(spark, input_dir, output_dir, Period(start, end), options)
    pending_revision = run.folder.unpublished_revision(run.period)
    if pending_revision is not None:
        run.folder.publish()
        return spark.read.parquet((pending_revision.root / _ADJUSTMENTS_TABLE).path)
    run.folder.require_published(run.period)
    totals = run.billable_usage(run.read_input(), run.folder.next_revision().root)
    return rebill(run.folder, run.period, totals)


def rebill_late_files(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Bill a period from its on-time logs, rebill it with all logs, and return the adjustments."""
    warehouse = Warehouse(spark, data_dir)
    folder = RunFolder(resolve_output_folder(spark, output_dir, "rebill"))
    folder.require_unbilled()
    on_time = F.col("delivered_at") < timestamp_literal(
        period.closes_at(DELIVERY_GRACE_PERIOD)
    )
    records = warehouse.with_region(warehouse.usage_records(period))
    totals = checkpoint_eagerly(
        aggregate_usage(records, "domain", "region", on_time.alias("on_time"))
    )
    closing_snapshot = to_snapshot(
        warehouse.registrations(), to_profile(totals.filter(F.col("on_time")))
    )
    folder.save_snapshot(closing_snapshot, period)
    folder.publish()
    return rebill(folder, period, totals)


def _validate_request_counts_not_decreased(comparison: DataFrame) -> None:
    """Raise if any domain has fewer requests than were previously billed.

    Late logs only add requests, so a decrease means that earlier logs are missing.
    """
    map_cols = (_ORIGINAL_MAP_COLUMNS["requests_by_region"], "requests_by_region")
    old_count, new_count = (
        sum(F.col(name)[region] for region in REGIONS) for name in map_cols
    )
    violation = comparison.filter(new_count < old_count).first()
    if violation is not None:
        raise InvalidArgumentError(
            f"{violation.domain} has fewer requests than were billed; a rebill needs all the logs"
        )


def _find_changed_values(comparison: DataFrame) -> DataFrame:
    return (
        explode_event_kinds(comparison)
        .select(
            "project_id",
            "domain",
            "ssl_type",
            "metric",
            "region",
            event_value(*_ORIGINAL_MAP_COLUMNS.values()).alias("first_value"),
            event_value(*PROFILE_MAPS).alias("final_value"),
        )
        .withColumn("adjustment", F.col("final_value") - F.col("first_value"))
        .filter(F.col("adjustment") != 0)
    )
