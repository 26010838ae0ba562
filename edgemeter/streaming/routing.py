"""Streaming validation and routing of log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.model import LineClass
from edgemeter.operators import logs
from edgemeter.operators.countries import assign_region
from edgemeter.storage.location import Location
from edgemeter.storage.table import StoredTable
from edgemeter.streaming.job import Flow, StreamJob

_ATTRIBUTION_COLUMNS = ("ts", "domain", "region", "bytes")
_REQUEST_SCHEMA = """
    file_name string, line_no bigint, ts timestamp_ntz, domain string, region string, bytes bigint
"""
_QUARANTINE_SCHEMA = "file_name string, line_no bigint, line_class string, line string"


class LineRouter(StreamJob):
    """Appends valid requests to one table and quarantines malformed lines with their raw text.

    Directives and lines from non-log files are dropped. Each line is parsed once for both tables.
    """

    def __init__(self, output: Location, countries: DataFrame) -> None:
        super().__init__(output)
        self._countries = countries
        self.requests = StoredTable(output / "requests", _REQUEST_SCHEMA)
        self.quarantine = StoredTable(output / "quarantine", _QUARANTINE_SCHEMA)

    def flows(self, stream: DataFrame) -> list[Flow]:
        classified = logs.classify_lines(
            logs.drop_directives(logs.filter_log_files(stream))
        )
        malformed_text = F.when(~logs.is_request(), F.col("line")).alias("line")
        lines = assign_region(classified, self._countries).select(
            "file_name", "line_no", "line_class", malformed_text, *_ATTRIBUTION_COLUMNS
        )
        return [Flow("lines", lines, self._store)]

    def result(self) -> DataFrame:
        """Return the union of both tables. Malformed lines have null ts, domain, region and bytes."""
        requests = self.requests.read().withColumn(
            "line_class", F.lit(LineClass.REQUEST)
        )
        return (
            self.quarantine.read()
            .drop("line")
            .unionByName(requests, allowMissingColumns=True)
        )

    def _store(self, batch_id: str, lines: DataFrame) -> None:
        self.requests.append(
            batch_id, logs.filter_requests(lines).drop("line_class", "line")
        )
        self.quarantine.append(
            batch_id, lines.filter(~logs.is_request()).drop(*_ATTRIBUTION_COLUMNS)
        )
