"""Peak bandwidth and request rate per domain."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH
from edgemeter.functions.ranks import (
    percentile_of_sorted,
    percentile_position,
    value_at,
)
from edgemeter.functions.times import (
    from_ordinal_seconds,
    to_ordinal_seconds,
    seconds_since,
)
from edgemeter.operators.usage import aggregate_usage
from edgemeter.period import Period
from edgemeter.sources.warehouse import Warehouse

_SLOT_SECONDS = 300
_WINDOWS_PER_BLOCK = 60


def measure_bursts(requests: DataFrame, period: Period) -> DataFrame:
    """Compute each domain's p95 and peak bytes over the period's five-minute slots.

    The array collected per domain is bounded by the period length: 8,928 values for a 31-day month.
    Empty slots are not materialized; they rank as zeros after any negative totals.
    """
    total_slots = F.lit(ceil(period.seconds / _SLOT_SECONDS))
    slot_index = F.floor(seconds_since(period.start, F.col("ts")) / _SLOT_SECONDS)
    slot_bytes = F.col("loads")
    empty_slots = total_slots - F.size(slot_bytes)

    def percentile_of_all_slots(percent: int) -> Column:
        position = percentile_position(total_slots, percent)
        return (
            F.when(position <= F.col("negative_slots"), value_at(slot_bytes, position))
            .when(position <= F.col("negative_slots") + empty_slots, 0)
            .otherwise(value_at(slot_bytes, position - empty_slots))
        )

    return (
        aggregate_usage(requests, "domain", slot_index)
        .groupBy("domain")
        .agg(
            F.sort_array(F.collect_list("bytes_out")).alias("loads"),
            F.count_if(F.col("bytes_out") < 0).alias("negative_slots"),
        )
        .select(
            "domain",
            percentile_of_all_slots(95).alias("p95_bytes"),
            percentile_of_all_slots(100).alias("peak_bytes"),
            F.size(slot_bytes).cast("bigint").alias("active_slots"),
            percentile_of_sorted(slot_bytes, 95).alias("active_p95_bytes"),
        )
    )


def burst_bandwidth_p95(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report each domain's 95th percentile bandwidth over five-minute intervals."""
    return measure_bursts(Warehouse(spark, data_dir).logged_requests(period), period)


def find_busiest_windows(requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Find each domain's sliding window with the most requests, choosing the earliest on a tie.

    Requests are pre-aggregated per second and partitioned into time blocks that are processed in
    parallel. The last `window_seconds - 1` seconds of each block are replicated into the next so
    that windows crossing the boundary are complete.
    """
    second = F.col("second")
    block_seconds = window_seconds * _WINDOWS_PER_BLOCK
    source_block = F.floor(second / block_seconds)
    last_block = F.floor((second + (window_seconds - 1)) / block_seconds)
    window = (
        Window.partitionBy("domain", "block")
        .orderBy(second)
        .rangeBetween(1 - window_seconds, 0)
    )
    candidate = F.struct(
        F.sum("request_count").over(window).alias("request_count"),
        (-second).alias("earliness"),
        F.sum("bytes_out").over(window).alias("bytes_out"),
    )
    return (
        aggregate_usage(
            requests, "domain", to_ordinal_seconds(F.col("ts")).alias("second")
        )
        .withColumn("block", F.explode(F.sequence(source_block, last_block)))
        .withColumn("candidate", candidate)
        .filter(F.col("block") == source_block)
        .groupBy("domain")
        .agg(F.max("candidate").alias("busiest"))
        .select(
            "domain",
            from_ordinal_seconds(-F.col("busiest.earliness")).alias("window_end"),
            "busiest.request_count",
            "busiest.bytes_out",
        )
    )


def peak_request_rate(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report each domain's busiest 60-second window in the period."""
    return find_busiest_windows(Warehouse(spark, data_dir).feed_requests(period))
