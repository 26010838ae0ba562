"""The warehouse: a folder of Parquet tables, each at `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgemeter.operators import logs
from edgemeter.operators.countries import assign_region, country_map
from edgemeter.operators.daily import build_daily_profiles, daily_totals
from edgemeter.operators.registry import registrations
from edgemeter.operators.usage import to_profile, to_snapshot, aggregate_usage
from edgemeter.period import Period
from edgemeter.storage.location import Location

TABLE_SCHEMAS = {
    # Raw lines of every file in the log folder.
    "log_lines": """
        file_name string, line_no bigint, edge string, delivered_at timestamp_ntz, line string
    """,
    # Raw lines of the current domain registry and country map.
    "registry_lines": "line_no bigint, line string",
    "country_lines": "line_no bigint, line string",
    # Individual request records from the live feed.
    "access_log": """
        record_id bigint, received_at timestamp_ntz, ts timestamp_ntz, client_ip string,
        method string, uri string, status int, bytes bigint, time_taken double, referer string,
        user_agent string, cookie string, country string
    """,
    # Timestamped full exports of the registry.
    "registry_exports": """
        exported_at timestamp_ntz, domain string, account_ref string, ssl_type string,
        project_id string
    """,
    # Snapshots saved by previous daily runs.
    "usage_snapshots": """
        run_at timestamp_ntz, usage_date date, domain string, account_ref string,
        project_id string, ssl_type string,
        by_region array<struct<region: string, bytes_out: bigint, request_count: bigint>>
    """,
    # Billing events published by previous runs.
    "billing_ledger": """
        run_at timestamp_ntz, metric string, event_id string, project_id string,
        resource_id string, domain string, offer_model string, start_date string,
        end_date string, region string, ssl_type string, value bigint
    """,
}


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables under `data_dir` and their commonly used views."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        location = Location(self.spark, self.data_dir) / f"{name}.parquet"
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(location.path)

    def registrations(self) -> DataFrame:
        return registrations(self.table("registry_lines"))

    def countries(self) -> DataFrame:
        return country_map(self.table("country_lines"))

    def log_lines(self) -> DataFrame:
        """Return the raw log lines, excluding lines from non-log files."""
        return logs.filter_log_files(self.table("log_lines"))

    def classified_lines(self) -> DataFrame:
        return logs.classify_lines(self.log_lines())

    def logged_requests(self, period: Period) -> DataFrame:
        """Return the period's well-formed requests from the log files."""
        return logs.filter_requests(logs.filter_period(self.classified_lines(), period))

    def usage_records(self, period: Period) -> DataFrame:
        """Return the records counted in a period's bill: requests and unattributed lines."""
        return logs.to_usage_records(
            logs.filter_period(self.classified_lines(), period)
        )

    def regional_usage(self, period: Period) -> DataFrame:
        """Aggregate the period's usage records by domain and region."""
        return aggregate_usage(
            self.with_region(self.usage_records(period)), "domain", "region"
        )

    def profile(self, period: Period) -> DataFrame:
        return to_profile(self.regional_usage(period))

    def snapshot(self, period: Period) -> DataFrame:
        return to_snapshot(self.registrations(), self.profile(period))

    def feed_requests(self, period: Period | None = None) -> DataFrame:
        """Return the well-formed requests from the live feed, optionally filtered to a period."""
        requests = logs.filter_requests(logs.classify_feed(self.table("access_log")))
        return requests if period is None else logs.filter_period(requests, period)

    def with_region(self, df: DataFrame) -> DataFrame:
        """Add a `region` column using the warehouse's country map."""
        return assign_region(df, self.countries())

    def daily_profiles(self) -> DataFrame:
        return build_daily_profiles(self.table("usage_snapshots"))

    def daily_totals(self) -> DataFrame:
        return daily_totals(self.table("usage_snapshots"))
