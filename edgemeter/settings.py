"""Deployment settings, read from the Spark session so that `--conf` applies to every job."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOST_SUFFIX = "spark.edgemeter.hostSuffix"
LOG_FILE_PREFIX = "spark.edgemeter.logFilePrefix"
BROADCAST_LIMIT = "spark.edgemeter.broadcastLimitBytes"
JOIN_SALTS = "spark.edgemeter.joinSalts"

LOG_FILE_SUFFIX = ".gz"


def host_suffix(spark: SparkSession) -> str:
    """Return the CDN host name that follows the customer's domain in every URI."""
    return spark.conf.get(HOST_SUFFIX, "cdnedge.test")


def log_file_prefix(spark: SparkSession) -> str:
    """Return the file name prefix that distinguishes log files from other files in a log folder."""
    return spark.conf.get(LOG_FILE_PREFIX, "cdnedge")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT, str(32 * 2**20)))


def join_salts(spark: SparkSession) -> int:
    """Return the number of salts per join key for lookup tables too large to broadcast."""
    return int(spark.conf.get(JOIN_SALTS, "2"))


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing at one wave of tasks instead of one task per path."""
    num_tasks = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def unsorted_write_settings() -> dict[str, str]:
    """Return settings that enable concurrent partition writers to avoid the default sort and spill.

    A task with more output partitions than this limit falls back to sorting its remaining rows.
    """
    return {"spark.sql.maxConcurrentOutputFileWriters": "128"}


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
