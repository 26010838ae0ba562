"""A log archive for reproducing past bills, with visitor data redacted."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import settings
from edgemeter.operators import logs
from edgemeter.operators.joins import join_lookup
from edgemeter.sources.files import read_log_lines
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.location import Location
from edgemeter.storage.scratch import resolve_output_folder
from edgemeter.storage.table import StoredTable

_ARCHIVED_FIELD_COUNT = 12
# Zero-based indices of the client address, referer, user agent and cookie fields.
_VISITOR_FIELD_INDICES = (2, 8, 9, 10)
_REPORT_SCHEMA = "file_name string, archived_lines bigint, omitted_lines bigint"


class LogArchive:
    """Stores gzip logs in `logs/`, one date per file, which billing reads like the originals.

    New files are staged under `drafts/` and moved to `logs/` once their source files are recorded,
    so rerunning or restarting a job never duplicates lines. Concurrent jobs are not supported.
    """

    def __init__(self, location: Location) -> None:
        self.logs = location / "logs"
        self._drafts = location / "drafts"
        self._sources = StoredTable(location / "sources", _REPORT_SCHEMA)

    def add(self, lines: DataFrame) -> None:
        """Archive lines with a valid timestamp, skipping any `file_name` already archived."""
        self._release_last_draft()
        archived_files = self.report().select("file_name")
        new_lines = logs.with_event_time(
            join_lookup(lines, archived_files, "file_name", how="left_anti")
        )
        has_timestamp = F.col("ts").isNotNull()
        draft_id = uuid.uuid4().hex
        (
            new_lines.filter(has_timestamp)
            .select(
                F.to_date("ts").alias("log_date"), _redact_visitor_fields(F.col("line"))
            )
            .hint("rebalance", "log_date")
            .write.partitionBy("log_date")
            .text((self._drafts / draft_id).path, compression="gzip")
        )
        counts = new_lines.groupBy("file_name").agg(
            F.count_if(has_timestamp).alias("archived_lines"),
            F.count_if(~has_timestamp).alias("omitted_lines"),
        )
        self._sources.append(draft_id, counts)
        self._release_last_draft()

    def report(self) -> DataFrame:
        """Return the `archived_lines` and `omitted_lines` counts for each source file."""
        return self._sources.read()

    def read(self) -> DataFrame:
        """Return `log_date` and `line` for every archived line."""
        lines = read_log_lines(
            self.logs.spark, self.logs.path, None if self.logs.exists() else []
        )
        return logs.with_event_time(lines).select(
            F.to_date("ts").alias("log_date"), "line"
        )

    def _release_last_draft(self) -> None:
        prefix = settings.log_file_prefix(self.logs.spark)
        for draft_id in self._sources.applied_changes()[-1:]:
            for partition in (self._drafts / draft_id).names():
                folder = self._drafts / draft_id / partition
                log_date = partition.partition("=")[2]
                for name in folder.names():
                    (folder / name).move_to(self.logs / f"{prefix}_{log_date}_{name}")


def archive_billing_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the logs to a daily archive with visitor fields redacted, and read it back."""
    archive = LogArchive(resolve_output_folder(spark, output_dir, "archive"))
    archive.add(Warehouse(spark, data_dir).log_lines())
    return archive.read()


def _redact_visitor_fields(line: Column) -> Column:
    def redact_field(field: Column, index: Column) -> Column:
        return F.when(index.isin(*_VISITOR_FIELD_INDICES), "-").otherwise(field)

    fields = F.slice(F.split(line, r"\t"), 1, _ARCHIVED_FIELD_COUNT)
    return F.array_join(F.transform(fields, redact_field), "\t").alias("line")
