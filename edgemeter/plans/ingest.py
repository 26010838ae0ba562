"""Ingest delivered gzip logs into typed, date-partitioned Parquet."""

import uuid
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.operators import logs
from edgemeter.operators.usage import usage_aggregates
from edgemeter.settings import listing_settings, overridden
from edgemeter.sources.files import list_log_files, read_log_lines, exclude_listed_files
from edgemeter.storage.location import Location

_SCHEMA = """
    file_name string, ts timestamp_ntz, client_ip string, method string, uri string, status int,
    bytes bigint, time_taken double, referer string, user_agent string, cookie string,
    country string, domain string, line string, line_class string, log_date date, load_id string
"""


class LogStore:
    """Ingested logs, partitioned as `lines/line_class=<class>/log_date=<date>/load_id=<id>/`.

    The `request` partition is the request table; the other classes form the quarantine and retain
    the raw line. Loads are append-only, so late-arriving requests are added to their event date
    without rewriting existing partitions. Each load commits by writing a manifest of its files to
    `loads/<id>.json`, and only committed rows are visible to readers. Repeating or restarting a
    load is therefore idempotent. Concurrent loads are not supported.
    """

    def __init__(self, location: Location) -> None:
        self.spark = location.spark
        self._lines = location / "lines"
        self._loads = location / "loads"

    def load(
        self, log_dir: str, skip_list: str | None = None, files_per_load: int = 10_000
    ) -> None:
        """Load new log files in batches. Files already loaded or in `skip_list` are not opened."""
        available = exclude_listed_files(list_log_files(self.spark, log_dir), skip_list)
        pending = available.join(self.loaded_files(), "file_name", "left_anti")
        file_names = (
            row.file_name for row in pending.hint("rebalance").toLocalIterator()
        )
        while batch := list(islice(file_names, files_per_load)):
            lines = read_log_lines(self.spark, log_dir, batch)
            load_id = uuid.uuid4().hex
            writer = _to_storage_format(lines, load_id).write.mode("append")
            writer.partitionBy("line_class", "log_date", "load_id").parquet(
                self._lines.path
            )
            (self._loads / f"{load_id}.json").write_json({"files": batch})

    def loaded_files(self) -> DataFrame:
        """Return the `file_name` of every file in a committed load."""
        reader = self.spark.read.option("multiLine", True)
        manifests = reader.load(
            _paths_if_exists(self._loads), "json", "files array<string>"
        )
        return manifests.select(F.explode("files").alias("file_name"))

    def requests(self) -> DataFrame:
        """Return all requests with their typed log fields, `domain`, `file_name` and `log_date`."""
        return logs.filter_requests(self._read()).drop("line", "line_class", "load_id")

    def quarantine(self) -> DataFrame:
        """Return the `file_name`, `reason` and `line` of every malformed line."""
        malformed = self._read().filter(~logs.is_request())
        return malformed.select(
            "file_name", F.col("line_class").alias("reason"), "line"
        )

    def _read(self) -> DataFrame:
        committed_load_ids = [
            name.removesuffix(".json") for name in self._loads.names()
        ]
        with overridden(self.spark, listing_settings(self.spark)):
            lines = self.spark.read.load(
                _paths_if_exists(self._lines), "parquet", _SCHEMA
            )
        return lines.filter(F.col("load_id").isin(committed_load_ids))


def summarize_load(requests: DataFrame) -> DataFrame:
    """Summarize requests by source file and log date."""
    return (
        requests.groupBy("file_name", "log_date")
        .agg(
            *usage_aggregates(),
            F.count_distinct("domain").alias("domains"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select(
            "file_name",
            "log_date",
            "request_count",
            "bytes_out",
            "domains",
            "first_ts",
            "last_ts",
        )
    )


def _paths_if_exists(folder: Location) -> list[str]:
    return [folder.path] if folder.exists() else []


def _to_storage_format(lines: DataFrame, load_id: str) -> DataFrame:
    classified = logs.classify_lines(logs.drop_directives(lines)).drop("field_count")
    formatted = classified.withColumns(
        {
            "log_date": F.when(logs.is_request(), F.to_date("ts")),
            "line": F.when(~logs.is_request(), F.col("line")),
        }
    )
    # Rebalance to avoid small files for low-volume dates and split high-volume dates across tasks.
    rebalanced = formatted.hint("rebalance", "line_class", "log_date")
    return rebalanced.withColumn("load_id", F.lit(load_id))
