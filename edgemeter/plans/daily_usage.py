"""A persistent daily usage table, updated incrementally with each log delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.operators import logs
from edgemeter.operators.countries import assign_region
from edgemeter.operators.usage import merge_totals, aggregate_usage
from edgemeter.storage.location import Location
from edgemeter.storage.table import AccumulatingTable

_KEYS = ("usage_date", "domain", "region")
_SCHEMA = "usage_date date, domain string, region string, bytes_out bigint, request_count bigint"


class DailyUsageTable:
    """Usage totals per date, domain and region."""

    def __init__(self, location: Location) -> None:
        self._table = AccumulatingTable(location, _SCHEMA, merge_totals)

    def merge_delivery(
        self, delivery_id: str, lines: DataFrame, countries: DataFrame
    ) -> None:
        """Merge the requests in `lines` into the totals by event date, however late they arrive.

        Cost scales with the size of the delivery, not the table. Merges are idempotent per
        `delivery_id`, and deliveries can be merged in any order.
        """
        requests = logs.filter_requests(
            logs.classify_lines(logs.filter_log_files(lines))
        )
        enriched = assign_region(requests, countries).withColumn(
            "usage_date", F.to_date("ts")
        )
        self._table.add(delivery_id, aggregate_usage(enriched, *_KEYS))

    def read(self) -> DataFrame:
        return self._table.read()
