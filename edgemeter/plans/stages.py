"""Standalone queries for each billing stage, for tracing a billed value back to the logs.

The stages are listed in execution order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH
from edgemeter.model import EVENT_FIELDS, LOG_FIELDS, REGIONS, REGISTRATION_FIELDS
from edgemeter.operators import countries, events, logs, usage
from edgemeter.period import Period
from edgemeter.sinks.events import read_event_files, write_event_files
from edgemeter.sinks.tables import write_table
from edgemeter.sources.builtin_countries import default_country_map
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.scratch import resolve_output_folder

_LINE_KEY = ("file_name", "line_no")


def drop_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines, excluding `#` directive lines."""
    return logs.drop_directives(Warehouse(spark, data_dir).log_lines()).select(
        *_LINE_KEY, "line"
    )


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time of each non-directive log line, or null if missing or invalid."""
    return logs.with_event_time(drop_directives(spark, data_dir)).drop("line")


def filter_period(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return the log lines timestamped within a period, even if otherwise malformed."""
    return logs.filter_period(
        logs.with_event_time(drop_directives(spark, data_dir)), period
    )


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines into typed columns, skipping blank lines and directives."""
    parsed = logs.parse_lines(
        drop_directives(spark, data_dir).filter(F.col("line") != "")
    )
    return parsed.select(*_LINE_KEY, "field_count", "ts", *LOG_FIELDS[2:])


def rejected_records(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the malformed log lines relevant to a period, with rejection reasons."""
    rejected = logs.get_rejected_lines(
        Warehouse(spark, data_dir).classified_lines(), period
    )
    output = resolve_output_folder(spark, output_dir, "rejects")
    return write_table(
        rejected.select(*_LINE_KEY, "reason", "line"), output, "rejected-lines"
    )


def with_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer domain from each feed record's URI, or null if there is none."""
    records = Warehouse(spark, data_dir).table("access_log")
    return logs.with_domain(records).select("record_id", "uri", "domain")


def assign_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feed record's country to its billing region."""
    warehouse = Warehouse(spark, data_dir)
    with_region = warehouse.with_region(warehouse.table("access_log"))
    return with_region.select("record_id", "country", "region")


def to_usage_records(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return the metered domain, region and bytes for each log line in a period."""
    warehouse = Warehouse(spark, data_dir)
    records = warehouse.with_region(warehouse.usage_records(period))
    return records.select(*_LINE_KEY, "domain", "region", "bytes")


def usage_records(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return the metered domain, region and bytes for each feed record in a period."""
    warehouse = Warehouse(spark, data_dir)
    period_records = logs.filter_period(warehouse.table("access_log"), period)
    records = warehouse.with_region(
        logs.to_usage_records(logs.classify_feed(period_records))
    )
    return records.select("record_id", "domain", "region", "bytes")


def usage_by_region(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return a period's bytes and requests per domain and region, including unregistered domains."""
    return Warehouse(spark, data_dir).regional_usage(period)


def bandwidth_by_region(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return the byte totals per domain and region used for a period's bandwidth events."""
    return usage_by_region(spark, data_dir, period).drop("request_count")


def requests_by_region(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return the request counts per domain and region used for a period's request events."""
    return usage_by_region(spark, data_dir, period).drop("bytes_out")


def builtin_country_map_usage(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Aggregate a period's usage by domain and region using the built-in country map."""
    records = Warehouse(spark, data_dir).usage_records(period)
    with_region = countries.assign_region(records, default_country_map(spark))
    return usage.aggregate_usage(with_region, "domain", "region")


def usage_profile(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Pivot feed usage to one row per active domain, with byte and request columns per region."""
    region_cols = (
        F.col(f"{metric}_by_region")[region].alias(
            f"{metric}_{region.lower().replace(' ', '_')}"
        )
        for metric in ("bytes", "requests")
        for region in REGIONS
    )
    return _build_feed_profile(Warehouse(spark, data_dir), period).select(
        "domain", *region_cols
    )


def merge_usage(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Combine each domain's usage from the log files and the live feed, for all eight regions."""
    warehouse = Warehouse(spark, data_dir)
    merged = usage.merge_profiles(
        warehouse.profile(period), _build_feed_profile(warehouse, period)
    )
    return usage.flatten_profile(merged)


def attach_registry(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return usage in all regions for each registration whose domain was active in a period."""
    warehouse = Warehouse(spark, data_dir)
    active = usage.get_active_registrations(
        warehouse.registrations(), warehouse.profile(period)
    )
    return _flatten_snapshot_by_region(active)


def idle_domains(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return the registrations whose domain had no traffic in a period."""
    warehouse = Warehouse(spark, data_dir)
    idle = usage.get_idle_registrations(
        warehouse.registrations(), warehouse.usage_records(period)
    )
    return idle.select("line_no", *REGISTRATION_FIELDS)


def zero_fill_usage(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return the zero-filled usage rows billed for idle registrations."""
    return _flatten_snapshot_by_region(
        usage.with_zero_usage(idle_domains(spark, data_dir, period))
    )


def complete_usage(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return a period's usage in all regions for every registration, active or idle."""
    return _flatten_snapshot_by_region(Warehouse(spark, data_dir).snapshot(period))


def unpivot_usage(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Unpivot a period's usage into sixteen rows per registration, one per metric and region."""
    values = events.unpivot_snapshot(Warehouse(spark, data_dir).snapshot(period))
    return values.select("line_no", *REGISTRATION_FIELDS, "metric", "region", "value")


def stamp_billing_period(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Add the offer model and period bounds to the billed values."""
    return events.with_period_fields(unpivot_usage(spark, data_dir, period), period)


def stable_event_ids(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return the deterministic ids assigned to a period's events when stable ids are enabled."""
    numbered = events.with_occurrence(
        Warehouse(spark, data_dir).registrations(), "line_no"
    )
    event_key = ("line_no", "metric", "region")
    return events.with_stable_ids(events.explode_event_kinds(numbered), period).select(
        *event_key, "domain", "project_id", "occurrence", "event_id", "resource_id"
    )


def with_event_ids(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return a period's complete billing events, with stable ids."""
    warehouse = Warehouse(spark, data_dir)
    numbered = events.with_occurrence(warehouse.registrations(), "line_no")
    values = events.unpivot_snapshot(
        usage.to_snapshot(numbered, warehouse.profile(period))
    )
    return events.with_stable_ids(
        events.with_period_fields(values, period), period
    ).select(*EVENT_FIELDS)


def write_billing_events(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a period's event files from the warehouse, and return the events as written."""
    output = resolve_output_folder(spark, output_dir, "events")
    write_event_files(with_event_ids(spark, data_dir, period), output)
    return read_event_files(output)


def _build_feed_profile(warehouse: Warehouse, period: Period) -> DataFrame:
    requests = warehouse.with_region(warehouse.feed_requests(period))
    return usage.to_profile(usage.aggregate_usage(requests, "domain", "region"))


def _flatten_snapshot_by_region(snapshot: DataFrame) -> DataFrame:
    return usage.flatten_profile(snapshot).select(
        "line_no", *REGISTRATION_FIELDS, "region", "bytes_out", "request_count"
    )
