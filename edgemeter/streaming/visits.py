"""Sessionization of the live feed into visits per client and domain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.functions.times import from_stream_time
from edgemeter.operators import logs
from edgemeter.operators.usage import aggregate_usage
from edgemeter.storage.location import Location
from edgemeter.storage.table import StoredTable
from edgemeter.streaming.job import Flow, HighWaterMark, StreamJob
from edgemeter.streaming.timeliness import filter_timely_with_watermark

SESSION_GAP_MINUTES = 30

_SCHEMA = """
    domain string, client_ip string, first_ts timestamp_ntz, last_ts timestamp_ntz,
    request_count bigint, bytes_out bigint
"""
_FLOW_NAME = "visits"
_OPEN = "open"


class ClientVisits(StreamJob):
    """Sessionizes timely requests from an arrival-ordered feed into visits.

    A gap of more than 30 minutes starts a new visit, and an out-of-order request can merge two
    visits. A visit is appended as final when the watermark closes it. After each run, open visits
    are copied from the state store into the table, until the next batch supersedes them.
    Batches out of order by `received_at` are rejected, as the watermark might drop their requests.
    """

    def __init__(self, output: Location, state_partitions: int | None = None) -> None:
        super().__init__(output, state_partitions)
        self._visits = StoredTable(output / "visits", _SCHEMA)
        self._arrivals = HighWaterMark(output / "arrivals")

    def flows(self, stream: DataFrame) -> list[Flow]:
        feed = stream.observe(
            _FLOW_NAME,
            F.min("received_at").cast("string").alias("first"),
            F.max("received_at").cast("string").alias("last"),
        )
        requests = logs.filter_requests(logs.classify_feed(feed))
        timely = filter_timely_with_watermark(
            requests.filter(F.col("client_ip").isNotNull())
        )
        session_window = F.session_window(
            "event_time", f"{SESSION_GAP_MINUTES} minutes"
        )
        closed_visits = _to_visits(
            aggregate_usage(timely, "domain", "client_ip", session_window)
        )
        return [Flow(_FLOW_NAME, closed_visits, self._store_closed)]

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        change_ids = self._visits.applied_changes()
        if change_ids and not change_ids[-1].startswith(_OPEN):
            self._visits.replace(
                f"{_OPEN}-after-{change_ids[-1]}", self._open_visits(), F.lit(_OPEN)
            )

    def result(self) -> DataFrame:
        return self._visits.read()

    def _store_closed(self, batch_id: str, closed_visits: DataFrame) -> None:
        metrics = self.observed(_FLOW_NAME)
        first, last = (
            metrics[bound] and [metrics[bound]] for bound in ("first", "last")
        )
        with self._arrivals.in_order(batch_id, first, last):
            self._visits.append(batch_id, closed_visits, emptying=[_OPEN])

    def _open_visits(self) -> DataFrame:
        state = self.output.spark.read.format("statestore").load(
            self.checkpoint(_FLOW_NAME).path
        )
        # The state store names each aggregation buffer after its aggregate function.
        column_mapping = {"sum": "bytes_out", "count": "request_count"}
        return _to_visits(state.select("value.*").withColumnsRenamed(column_mapping))


def _to_visits(sessions: DataFrame) -> DataFrame:
    gap = F.make_dt_interval(mins=F.lit(SESSION_GAP_MINUTES))
    return sessions.select(
        "domain",
        "client_ip",
        from_stream_time(F.col("session_window.start")).alias("first_ts"),
        (from_stream_time(F.col("session_window.end")) - gap).alias("last_ts"),
        "request_count",
        "bytes_out",
    )
