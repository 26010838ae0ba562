"""Alerts on a domain's monthly bandwidth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.operators import logs
from edgemeter.operators.joins import join_lookup
from edgemeter.operators.ranking import with_running_sum
from edgemeter.storage.location import Location
from edgemeter.storage.scratch import cached
from edgemeter.storage.table import AccumulatingTable, StoredTable
from edgemeter.streaming.job import Flow, HighWaterMark, StreamJob, get_arrival_range

THRESHOLDS = (10**6, 10**7, 10**8, 10**9)

_KEYS = ("domain", "month_start")
_ARRIVAL_ORDER_COLUMNS = ("received_at", "record_id")
_SUM_SCHEMA = "domain string, month_start date, bytes_out bigint, alerted_up_to bigint"
_ALERT_SCHEMA = """
    domain string, month_start date, threshold bigint, record_id bigint,
    received_at timestamp_ntz, running_bytes bigint
"""


class UsageAlerts(StreamJob):
    """Raises one alert, for the very request that takes a domain's month to a threshold.

    A batch that goes back in `received_at` and `record_id` is refused. The sums are kept in a table
    rather than in per-key stream state, which would hand all of a busy domain's requests to one
    task. Only the requests of domains that can reach a new threshold in the batch are put in order,
    and that in parallel blocks.
    """

    def __init__(
        self, output: Location, thresholds: Sequence[int] = THRESHOLDS
    ) -> None:
        super().__init__(output)
        self._thresholds = list(thresholds)
        self._sums = AccumulatingTable(
            output / "running-sums", _SUM_SCHEMA, _aggregate_changes
        )
        self._arrivals = HighWaterMark(output / "arrivals")
        self._alerts = StoredTable(output / "alerts", _ALERT_SCHEMA)

    def flows(self, stream: DataFrame) -> list[Flow]:
        month_start = F.trunc(F.to_date("ts"), "month").alias("month_start")
        requests = logs.filter_requests(logs.classify_feed(stream))
        slim = requests.select("domain", month_start, *_ARRIVAL_ORDER_COLUMNS, "bytes")
        return [Flow("requests", slim, self._store)]

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _store(self, batch_id: str, requests: DataFrame) -> None:
        with self._arrivals.in_order(
            batch_id, *get_arrival_range(requests, "record_id")
        ):
            if batch_id not in self._sums.parts.applied_changes():
                self._alert(batch_id, requests)

    def _alert(self, batch_id: str, requests: DataFrame) -> None:
        """The sums move last, so a batch that is run again starts from the same ones."""
        added = requests.groupBy(*_KEYS).agg(
            F.sum("bytes").alias("added_bytes"),
            F.sum(F.greatest("bytes", F.lit(0))).alias("greatest_rise"),
        )
        with cached(added), cached(
            _find_first_threshold_crossings(requests, self._within_reach(added))
        ) as alerts:
            self._alerts.append(batch_id, alerts)
            changes = added.select(
                *_KEYS, F.col("added_bytes").alias("bytes_out")
            ).unionByName(
                alerts.select(*_KEYS, F.col("threshold").alias("alerted_up_to")),
                allowMissingColumns=True,
            )
            self._sums.add(batch_id, changes)

    def _within_reach(self, added: DataFrame) -> DataFrame:
        """The months that may reach new `thresholds` in this batch, with their `opening_bytes`."""
        opening = F.coalesce("bytes_out", F.lit(0))
        alerted = F.coalesce("alerted_up_to", F.lit(0))
        reachable = F.filter(
            F.lit(self._thresholds).cast("array<bigint>"),
            lambda threshold: threshold.between(
                alerted + 1, opening + F.col("greatest_rise")
            ),
        )
        months = added.select(F.collect_set(F.unix_date("month_start"))).first()[0]
        starts = [F.date_from_unix_date(F.lit(day)) for day in months]
        sums = self._sums.read().filter(F.col("month_start").isin(starts))
        return (
            added.join(sums, list(_KEYS), "left")
            .select(
                *_KEYS, opening.alias("opening_bytes"), reachable.alias("thresholds")
            )
            .filter(F.size("thresholds") > 0)
        )


def _find_first_threshold_crossings(
    requests: DataFrame, watched: DataFrame
) -> DataFrame:
    with cached(watched):
        # Filling the cache shows how few months are watched, so that they can be broadcast.
        watched.count()
        summed = with_running_sum(
            join_lookup(requests, watched, *_KEYS),
            "bytes",
            _KEYS,
            _ARRIVAL_ORDER_COLUMNS,
        )
    return (
        summed.withColumn(
            "running_bytes", F.col("opening_bytes") + F.col("running_sum")
        )
        .withColumn("threshold", F.explode("thresholds"))
        .filter(F.col("running_bytes") >= F.col("threshold"))
        .filter(F.col("running_bytes") - F.col("bytes") < F.col("threshold"))
        .groupBy(*_KEYS, "threshold")
        .agg(F.min(F.struct(*_ARRIVAL_ORDER_COLUMNS, "running_bytes")).alias("first"))
        .select(*_KEYS, "threshold", "first.*")
    )


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_KEYS).agg(
        F.sum("bytes_out").alias("bytes_out"),
        F.max("alerted_up_to").alias("alerted_up_to"),
    )
