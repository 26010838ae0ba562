"""Usage totals updated incrementally as logs and feed records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.errors import PeriodMismatchError
from edgemeter.operators import logs, usage
from edgemeter.operators.countries import assign_region
from edgemeter.period import Period
from edgemeter.sources.warehouse import TABLE_SCHEMAS
from edgemeter.storage.location import Location
from edgemeter.storage.table import AccumulatingTable, StoredTable
from edgemeter.streaming.job import Flow, StreamJob
from edgemeter.streaming.timeliness import is_timely

_TOTALS_SCHEMA = "bytes_out bigint, request_count bigint"


class BillingTotals(StreamJob):
    """Aggregates each registration's usage for the open period from a stream of log lines.

    There is no watermark, so late lines are never dropped. State is still bounded by the period's
    domains and regions. Once all lines have arrived, the totals match the billing run.
    """

    def __init__(
        self,
        output: Location,
        period: Period,
        registrations: DataFrame,
        countries: DataFrame,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(output, state_partitions)
        self._period = period
        self._registrations = registrations
        self._countries = countries
        self._totals = AccumulatingTable(
            output / "totals",
            f"domain string, region string, {_TOTALS_SCHEMA}",
            _get_latest_totals,
        )

    def flows(self, stream: DataFrame) -> list[Flow]:
        classified = logs.classify_lines(logs.filter_log_files(stream))
        records = logs.to_usage_records(logs.filter_period(classified, self._period))
        totals = usage.aggregate_usage(
            assign_region(records, self._countries), "domain", "region"
        )
        return [Flow("totals", totals, self._totals.add, "update")]

    def catch_up(self, stream: DataFrame) -> None:
        """Process new data. State is tied to one period, so each period needs its own folder."""
        marker_file = self.output / "period.json"
        metadata = {"period": str(self._period.padded())}
        if not marker_file.exists():
            marker_file.write_json(metadata)
        elif marker_file.read_json() != metadata:
            raise PeriodMismatchError(
                f"{self.output} holds the totals of another period"
            )
        super().catch_up(stream)

    def result(self) -> DataFrame:
        snapshot = usage.to_snapshot(
            self._registrations, usage.to_profile(self._totals.read())
        )
        return usage.flatten_profile(snapshot).select(
            F.col("line_no").alias("registry_line_no"),
            "region",
            "domain",
            "project_id",
            "ssl_type",
            "bytes_out",
            "request_count",
        )


class HourlyUsage(StreamJob):
    """Aggregates usage per clock hour, domain and region from a feed in any order.

    Each batch adds its partial sums to the table, so no streaming state or watermark is needed.
    Untimely requests are stored separately for the batch run instead of being dropped.
    """

    def __init__(
        self,
        output: Location,
        countries: DataFrame,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(output, state_partitions)
        self._countries = countries
        schema = (
            f"hour_start timestamp_ntz, domain string, region string, {_TOTALS_SCHEMA}"
        )
        self._hours = AccumulatingTable(output / "hours", schema, usage.merge_totals)
        self._untimely = StoredTable(output / "untimely", TABLE_SCHEMAS["access_log"])

    def flows(self, stream: DataFrame) -> list[Flow]:
        untimely = F.when(~is_timely(), F.struct(*stream.columns)).alias("untimely")
        requests = logs.filter_requests(logs.classify_feed(stream))
        projected = requests.select("ts", "domain", "country", "bytes", untimely)
        return [Flow("requests", projected, self._store)]

    def result(self) -> DataFrame:
        return self._hours.read()

    def untimely_requests(self) -> DataFrame:
        return self._untimely.read()

    def _store(self, batch_id: str, requests: DataFrame) -> None:
        is_untimely = F.col("untimely").isNotNull()
        midnight = F.to_date("ts").cast("timestamp_ntz")
        hour_start = (midnight + F.hour("ts").cast("interval hour")).alias("hour_start")
        timely = assign_region(requests.filter(~is_untimely), self._countries)
        self._hours.add(
            batch_id, usage.aggregate_usage(timely, hour_start, "domain", "region")
        )
        self._untimely.append(
            batch_id, requests.filter(is_untimely).select("untimely.*")
        )


def _get_latest_totals(versions: DataFrame) -> DataFrame:
    """Return the latest running totals for each key, identified by the highest request count."""
    keys = versions.drop("bytes_out", "request_count").columns
    return versions.groupBy(*keys).agg(
        F.max_by("bytes_out", "request_count").alias("bytes_out"),
        F.max("request_count").alias("request_count"),
    )
