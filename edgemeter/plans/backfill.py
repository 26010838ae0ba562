"""Backfill missed daily billing runs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.defaults import BACKFILL_DAYS, BACKFILL_START
from edgemeter.errors import InvalidArgumentError
from edgemeter.functions.times import seconds_since
from edgemeter.period import Period, parse_bound
from edgemeter.plans.inputs import BillingInput
from edgemeter.sinks.run_folder import RunFolder
from edgemeter.sinks.tables import write_table
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.location import Location
from edgemeter.storage.scratch import resolve_output_folder, materialize_as_parquet

_DAY = timedelta(days=1)
_DAY_SECONDS = 86_400
_MAX_CONCURRENT_PERIODS = 8


def backfill(
    source: BillingInput,
    output: Location,
    first_start: str,
    days: int,
    allow_empty: bool = False,
) -> DataFrame:
    """Bill `days` consecutive 24-hour periods from `first_start` and return all their events.

    Each period gets the same folder and results as a standalone run. Adjacent periods share their
    boundary second, so a request in that second is billed in both. The logs are scanned once for
    all periods without a snapshot, and completed periods are left unchanged. Logs with no requests
    raise an error unless `allow_empty` is set.
    """
    if days < 1:
        raise InvalidArgumentError(f"a backfill needs at least one period, not {days}")
    starts = [parse_bound(first_start) + day * _DAY for day in range(days)]
    periods = [Period.between(start, start + _DAY) for start in starts]
    folders = {period: RunFolder(output / period.label) for period in periods}
    unmetered = [
        period for period in periods if folders[period].snapshot(period) is None
    ]
    if unmetered and not allow_empty:
        source.require_requests()
    usage_by_period = (
        _aggregate_by_period(source, unmetered, output) if unmetered else {}
    )

    def bill_period(period: Period) -> DataFrame:
        folder = folders[period]
        if period in usage_by_period:
            folder.save_snapshot(source.snapshot(usage_by_period[period]), period)
        folder.publish()
        return folder.events()

    with ThreadPoolExecutor(_MAX_CONCURRENT_PERIODS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(output.spark)(bill_period), period)
            for period in periods
        ]
        return reduce(DataFrame.unionByName, [future.result() for future in futures])


def backfill_daily_billing(
    spark: SparkSession,
    data_dir: str,
    first_start: str = BACKFILL_START,
    days: int = BACKFILL_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill daily runs from the warehouse and return their event values."""
    source = BillingInput.from_warehouse(Warehouse(spark, data_dir))
    output = resolve_output_folder(spark, output_dir, "backfill")
    # Without `output_dir`, nothing is published externally, so billing zero usage is harmless.
    events = backfill(source, output, first_start, days, allow_empty=output_dir is None)
    return events.select(
        "start_date",
        "end_date",
        "metric",
        "project_id",
        "domain",
        "region",
        "ssl_type",
        "value",
    )


def _aggregate_by_period(
    source: BillingInput, periods: list[Period], output: Location
) -> dict[Period, DataFrame]:
    """Aggregate the full range by day, then filter the materialized result for each period."""
    full_range = Period(periods[0].start_date, periods[-1].end_date)
    elapsed_seconds = seconds_since(full_range.start, F.col("ts"))
    day = F.floor(elapsed_seconds / _DAY_SECONDS).alias("day")
    is_first_second = (elapsed_seconds % _DAY_SECONDS == 0).alias("opens_day")
    usage = materialize_as_parquet(
        source.tally(full_range, day, is_first_second), "day"
    )
    write_table(
        source.quarantine(usage), output / "quarantine", full_range.label, replace=True
    )

    def get_period_usage(day_index: int) -> DataFrame:
        is_end_boundary = (F.col("day") == day_index + 1) & F.col("opens_day")
        return usage.filter((F.col("day") == day_index) | is_end_boundary)

    return {
        period: get_period_usage((period.start - full_range.start).days)
        for period in periods
    }
