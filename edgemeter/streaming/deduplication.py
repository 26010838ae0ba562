"""Deduplicated usage metering for a feed that may redeliver records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.model import LOG_FIELDS
from edgemeter.operators import logs
from edgemeter.operators.usage import merge_totals, aggregate_usage
from edgemeter.storage.location import Location
from edgemeter.storage.table import AccumulatingTable
from edgemeter.streaming.job import Flow, StreamJob

_KEYS = ("usage_date", "domain")
_SCHEMA = "usage_date date, domain string, bytes_out bigint, request_count bigint"


class DeduplicatedUsage(StreamJob):
    """Aggregates usage per day and domain, deduplicating requests on all log fields.

    Duplicates can arrive at any time, so state retains a 32-byte digest per request indefinitely.
    """

    def __init__(self, output: Location, state_partitions: int | None = None) -> None:
        super().__init__(output, state_partitions)
        self._days = AccumulatingTable(output / "days", _SCHEMA, merge_totals)

    def flows(self, stream: DataFrame) -> list[Flow]:
        requests = logs.filter_requests(logs.classify_feed(stream))
        usage_date = F.to_date("ts").alias("usage_date")
        projected = requests.select(
            _request_digest().alias("digest"), usage_date, "domain", "bytes"
        )
        # Unlike `dropDuplicates`, an aggregate merges duplicates before the shuffle. The batch
        # timestamp is stable across retries, so a request is new if it has only one batch time.
        timestamped = projected.withColumn("batch_time", F.current_timestamp())
        is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        new_requests = (
            timestamped.groupBy(*projected.columns).agg(is_new).filter("is_new")
        )
        return [Flow("first-copies", new_requests, self._store, "update")]

    def result(self) -> DataFrame:
        return self._days.read()

    def _store(self, batch_id: str, new_requests: DataFrame) -> None:
        self._days.add(batch_id, aggregate_usage(new_requests, *_KEYS))


def _request_digest() -> Column:
    """Return the SHA-256 of the log fields as JSON, preserving field boundaries and null vs empty."""
    field_columns = {name: F.col(name) for name in LOG_FIELDS[2:]}
    # JSON would truncate timestamps to milliseconds and distinguish -0.0 from 0.0.
    field_columns |= {
        "ts": F.col("ts").cast("string"),
        "time_taken": F.col("time_taken") + 0.0,
    }
    fields = F.struct(*(value.alias(name) for name, value in field_columns.items()))
    return F.unhex(F.sha2(F.to_json(fields, {"ignoreNullFields": "true"}), 256))
