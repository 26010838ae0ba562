"""Billing for multiple networks whose logs share one input folder."""

import logging
import re
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import settings
from edgemeter.errors import NothingToBillError
from edgemeter.model import BANDWIDTH_METRIC
from edgemeter.operators.usage import sum_where
from edgemeter.period import Period
from edgemeter.plans.billing import RunOptions, run_billing
from edgemeter.plans.inputs import HostObserver
from edgemeter.storage.location import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Network:
    """A network, identified by its log file prefix and the host suffix in its URIs."""

    log_prefix: str
    host_suffix: str

    @property
    def folder_name(self) -> str:
        """A readable name, with a checksum to avoid collisions on case-insensitive file systems."""
        name = f"{self.log_prefix}/{self.host_suffix}"
        return f"{re.sub(r'[^A-Za-z0-9.]', '-', name)}-{zlib.crc32(name.encode()):08x}"


def bill_networks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    period: Period,
    networks: Sequence[Network],
    options: RunOptions | None = None,
) -> DataFrame:
    """Bill each network into a separate folder, and return its usage per project and region.

    A network with no logs or requests is skipped without failing the others. It gets one row with
    the reason as its `outcome` instead of `published`, and its folder stays available for a rerun.
    """
    observers = _build_host_watches_by_prefix(networks)

    def bill_network(network: Network) -> DataFrame:
        folder = Location(spark, output_dir) / network.folder_name
        overrides = {
            settings.LOG_FILE_PREFIX: network.log_prefix,
            settings.HOST_SUFFIX: network.host_suffix,
        }
        try:
            with settings.overridden(spark, overrides):
                bounds = (period.start_date, period.end_date)
                observer = observers[network.log_prefix]
                events = run_billing(
                    spark, input_dir, folder.path, *bounds, options, observer
                )
            outcome, usage = "published", _aggregate_usage_by_project(events)
        except NothingToBillError as exc:
            log.warning("Refused %s: %s", network, exc)
            outcome, usage = exc.reason, _create_null_usage_row(spark)
        return usage.select(
            F.lit(network.log_prefix).alias("log_prefix"),
            F.lit(network.host_suffix).alias("host_suffix"),
            F.lit(outcome).alias("outcome"),
            "*",
        )

    return reduce(DataFrame.unionByName, map(bill_network, networks))


def _build_host_watches_by_prefix(
    networks: Sequence[Network],
) -> dict[str, HostObserver]:
    """Build one `HostObserver` per log prefix.

    Networks sharing a prefix read the same files, so one scan can check every host after the first.
    """
    hosts_by_prefix = defaultdict(list)
    for network in networks:
        hosts_by_prefix[network.log_prefix].append(network.host_suffix)
    return {
        prefix: HostObserver(suffixes[1:])
        for prefix, suffixes in hosts_by_prefix.items()
    }


def _aggregate_usage_by_project(events: DataFrame) -> DataFrame:
    is_bandwidth = F.col("metric") == BANDWIDTH_METRIC
    return events.groupBy("project_id", "region").agg(
        sum_where(is_bandwidth, "value").alias("bytes_out"),
        sum_where(~is_bandwidth, "value").alias("request_count"),
    )


def _create_null_usage_row(spark: SparkSession) -> DataFrame:
    column_types = {"project_id": "string", "region": "string"}
    column_types |= {"bytes_out": "long", "request_count": "long"}
    null_cols = (
        F.lit(None).cast(dtype).alias(name) for name, dtype in column_types.items()
    )
    return spark.range(1, numPartitions=1).select(*null_cols)
