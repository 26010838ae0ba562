"""Monthly billing close over a stream of log lines."""

from calendar import monthrange
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.defaults import DELIVERY_GRACE_PERIOD
from edgemeter.operators import logs, usage
from edgemeter.operators.countries import assign_region
from edgemeter.operators.joins import materialize_if_size_uncertain, join_lookup
from edgemeter.period import Period
from edgemeter.sinks.run_folder import RunFolder
from edgemeter.storage.location import Location
from edgemeter.storage.table import AccumulatingTable
from edgemeter.streaming.job import Flow, HighWaterMark, StreamJob

# Months are indexed from January of year 0, so there are at most 120,000 of them.
_KEYS = ("month", "domain", "region")
_AMOUNT_COLUMNS = ("bytes_out", "request_count", "carried_bytes", "carried_requests")
_SCHEMA = f"month int, domain string, region string, {' bigint, '.join(_AMOUNT_COLUMNS)} bigint"
_FLOW_NAME = "lines"


class MonthlyClose(StreamJob):
    """Publishes a month's events exactly once, when a file is delivered at or after its close.

    Late-arriving usage is carried forward to the first open month, so nothing is lost or billed
    twice, even if files arrive out of order.
    """

    def __init__(
        self, output: Location, registrations: DataFrame, countries: DataFrame
    ) -> None:
        super().__init__(output)
        self._registrations = registrations
        self._countries = countries
        self._usage = AccumulatingTable(output / "usage", _SCHEMA, _aggregate_totals)
        self._first_open = HighWaterMark(output / "first-open-month")

    def flows(self, stream: DataFrame) -> list[Flow]:
        first_open = _first_open_month(F.max("delivered_at")).alias("first_open")
        lines = stream.select("file_name", "delivered_at", "line").observe(
            _FLOW_NAME, first_open
        )
        return [Flow(_FLOW_NAME, lines, self._store, cache_batches=False)]

    def bill(self, year: int, month: int) -> RunFolder:
        """Return the folder that holds a month's snapshot and events once it has closed."""
        return RunFolder(self.output / "bills" / f"{year:04d}-{month:02d}")

    def result(self) -> DataFrame:
        """Return usage per registration and region for every month with usage, open or closed."""
        (first_open,) = self._first_open.latest() or [0]
        totals = materialize_if_size_uncertain(self._usage.read())
        months = F.explode(F.lit(_collect_months(totals)).cast("array<int>"))
        spine = self._registrations.withColumn("month", months).withColumn(
            "region", F.explode(usage.all_regions())
        )
        month = F.col("month")
        return join_lookup(spine, totals, *_KEYS, how="left").select(
            F.make_date(F.floor(month / 12), month % 12 + 1, F.lit(1)).alias(
                "month_start"
            ),
            F.col("line_no").alias("registry_line_no"),
            "region",
            "domain",
            "project_id",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in _AMOUNT_COLUMNS),
            (month < first_open).alias("closed"),
        )

    def _store(self, batch_id: str, lines: DataFrame) -> None:
        (prev_first_open,) = self._first_open.before(batch_id) or [0]
        if batch_id in self._usage.parts.applied_changes():
            # Usage is already stored, but the batch must be scanned to find which months it closes.
            lines.count()
        else:
            self._usage.add(batch_id, self._totals(lines, prev_first_open))
        batch_first_open = self.observed(_FLOW_NAME)["first_open"] or 0
        if batch_first_open > prev_first_open:
            is_closing = F.col("month").between(prev_first_open, batch_first_open - 1)
            for closed_month in _collect_months(
                self._usage.parts.read().filter(is_closing)
            ):
                self._publish(closed_month)
        self._first_open.advance(batch_id, [batch_first_open])

    def _totals(self, lines: DataFrame, prev_first_open: int) -> DataFrame:
        timestamped = logs.classify_lines(logs.filter_log_files(lines)).filter(
            F.col("ts").isNotNull()
        )
        records = assign_region(logs.to_usage_records(timestamped), self._countries)
        month = F.greatest(
            _month_index(F.col("ts")),
            _first_open_month(F.col("delivered_at")),
            F.lit(prev_first_open),
        )
        is_carried = month > _month_index(F.col("ts"))
        return records.groupBy(month.alias("month"), "domain", "region").agg(
            *usage.usage_aggregates(),
            usage.sum_where(is_carried, "bytes").alias("carried_bytes"),
            F.count_if(is_carried).alias("carried_requests"),
        )

    def _publish(self, month_index: int) -> None:
        year = month_index // 12
        month = month_index % 12 + 1
        month_end = datetime(year, month, monthrange(year, month)[1], 23, 59, 59)
        period = Period.between(datetime(year, month, 1), month_end)
        folder = self.bill(year, month)
        if folder.snapshot(period) is None:
            partial_totals = self._usage.parts.read().filter(
                F.col("month") == month_index
            )
            profile = materialize_if_size_uncertain(usage.to_profile(partial_totals))
            folder.save_snapshot(
                usage.to_snapshot(self._registrations, profile), period
            )
        folder.publish()


def _month_index(timestamp: Column) -> Column:
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def _first_open_month(timestamp: Column) -> Column:
    """Return the index of the earliest month still open at `timestamp`."""
    return _month_index(timestamp - F.lit(DELIVERY_GRACE_PERIOD))


def _collect_months(totals: DataFrame) -> list[int]:
    return sorted(row.month for row in totals.select("month").distinct().collect())


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_KEYS).agg(
        *(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS)
    )
