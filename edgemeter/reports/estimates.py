"""Approximate metrics computed from sketches whose size is bounded regardless of traffic volume."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH
from edgemeter.period import Period
from edgemeter.sinks.tables import write_table
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.scratch import resolve_output_folder

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_CLIENT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Per-task frequent-item sketches are merged into this many groups before a final single-task merge.
_MERGE_GROUPS = 256


def summarize_clients(requests: DataFrame) -> DataFrame:
    """Count requests with a client IP and sketch those IPs, per domain and `usage_date`."""
    # Hash first, because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("client_ip"), _CLIENT_SKETCH_BITS)
    return (
        requests.filter(F.col("client_ip").isNotNull())
        .groupBy("domain", F.to_date("ts").alias("usage_date"))
        .agg(F.count("*").alias("request_count"), sketch.alias("sketch"))
    )


def estimate_clients(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct `clients` per day, Monday-based week and month."""
    span_starts = [
        F.col("usage_date").alias("day"),
        F.trunc("usage_date", "week").alias("week"),
        F.trunc("usage_date", "month").alias("month"),
    ]
    return (
        summaries.select("domain", "request_count", "sketch", *span_starts)
        .unpivot(["domain", "request_count", "sketch"], None, "span", "span_start")
        .groupBy("domain", "span", "span_start")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("clients"),
        )
    )


def approx_unique_clients(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily client summaries and estimate each domain's distinct clients from them alone."""
    summaries = summarize_clients(Warehouse(spark, data_dir).feed_requests(period))
    output_folder = resolve_output_folder(spark, output_dir, "clients")
    return estimate_clients(write_table(summaries, output_folder, "client-summaries"))


def estimate_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate quantiles of the finite `bytes` and `time_taken` values per day and region."""
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        requests.withColumn("usage_date", F.to_date("ts"))
        .unpivot(["usage_date", "region"], ["bytes", "time_taken"], "measure", "value")
        .filter(F.abs("value") < float("inf"))
        .groupBy("usage_date", "region", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("value").alias("max_value"),
        )
    )


def approx_response_quantiles(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report the approximate median and tail response size and latency per region and day."""
    warehouse = Warehouse(spark, data_dir)
    return estimate_quantiles(warehouse.with_region(warehouse.feed_requests(period)))


def estimate_heavy_clients(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every client IP with at least `min_share` of requests, and none with under half that.

    Each task builds a Misra-Gries sketch, so raw IPs are not shuffled. For any input order, the
    count error is at most 3.5 / num_counters of all requests, which is under a fifth of
    `min_share`. A threshold of 0.75 * `min_share` therefore satisfies both guarantees.
    """
    num_counters = F.lit(ceil(20 / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("client_ip"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_clients = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(ceil(2 / min_share))
    )
    return (
        requests.filter(F.col("client_ip").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("requests"))
        # Group by a constant: approx_top_k_combine fails in a global aggregate over empty input.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("requests").alias("total_requests"))
        .select(
            F.inline(top_clients).alias("client_ip", "estimated_requests"),
            "total_requests",
        )
        .filter(
            F.col("estimated_requests") >= 0.75 * min_share * F.col("total_requests")
        )
    )


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report heavy hitters: client IPs that send a significant share of all requests."""
    return estimate_heavy_clients(Warehouse(spark, data_dir).feed_requests(period))
