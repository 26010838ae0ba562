"""Audits of delivered log files: line classification, delivery lag, gaps and sampling."""

from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH, DELIVERY_GRACE_PERIOD
from edgemeter.functions.ranks import percentile_position
from edgemeter.functions.times import (
    to_ordinal_seconds,
    seconds_since,
    timestamp_literal,
)
from edgemeter.model import LineClass
from edgemeter.operators import logs
from edgemeter.operators.joins import join_lookup
from edgemeter.operators.ranking import top_n_per_group, with_running_sum
from edgemeter.operators.usage import sum_where
from edgemeter.period import Period
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.scratch import materialize_as_parquet

_SECONDS_PER_HOUR = 3600
_LINE_CLASS_BY_COUNT_COLUMN = {
    "directives": LineClass.DIRECTIVE,
    "blank_lines": LineClass.BLANK,
    "bad_timestamps": LineClass.BAD_TIMESTAMP,
    "outside_period": LineClass.OUTSIDE_PERIOD,
    "short_rows": LineClass.SHORT_ROW,
    "no_domains": LineClass.NO_DOMAIN,
    "bad_bytes": LineClass.BAD_BYTES,
    "requests": LineClass.REQUEST,
}


def audit_files(lines: DataFrame, period: Period) -> DataFrame:
    """Count each file's lines by class and find the first line that would abort a strict run.

    Non-log files are included.
    """
    line_class = F.col("line_class")
    fatal_line_no = F.when(line_class.isin(*LineClass.FATAL), F.col("line_no"))
    return (
        logs.mark_outside_period(logs.classify_lines(lines), period)
        .groupBy("file_name")
        .agg(
            logs.is_log_file(lines.sparkSession).alias("is_log_file"),
            F.count("*").alias("line_count"),
            *(
                F.count_if(line_class == value).alias(name)
                for name, value in _LINE_CLASS_BY_COUNT_COLUMN.items()
            ),
            F.min(fatal_line_no).alias("first_fatal_line_no"),
        )
    )


def log_file_audit(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report each delivered file's line counts, as a billing run would classify the lines."""
    return audit_files(Warehouse(spark, data_dir).table("log_lines"), period)


def measure_delivery_lag(requests: DataFrame, closes_at: datetime) -> DataFrame:
    """Compute the exact median, p95 and maximum request-to-delivery lag per edge, in seconds.

    `missed_requests` and `missed_bytes` cover requests delivered at or after `closes_at`.
    Percentiles come from a cumulative histogram of each edge's lags, to avoid sorting requests.
    """
    lag = to_ordinal_seconds(F.col("delivered_at")) - to_ordinal_seconds(F.col("ts"))
    is_late = F.col("delivered_at") >= timestamp_literal(closes_at)
    histogram = requests.groupBy("edge", lag.alias("lag")).agg(
        F.count("*").alias("requests"),
        F.count_if(is_late).alias("missed_requests"),
        sum_where(is_late, "bytes").alias("missed_bytes"),
    )

    def lag_percentile(percent: int) -> Column:
        reaches_percentile = F.col("running_sum") >= percentile_position(
            F.col("group_sum"), percent
        )
        return F.min(F.when(reaches_percentile, F.col("lag")))

    return (
        with_running_sum(histogram, "requests", ["edge"], ["lag"])
        .groupBy("edge")
        .agg(
            F.sum("requests").alias("request_count"),
            lag_percentile(50).alias("median_lag"),
            lag_percentile(95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
            F.sum("missed_requests").alias("missed_requests"),
            F.sum("missed_bytes").alias("missed_bytes"),
        )
    )


def delivery_lag_by_edge(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report each edge site's log delivery lag and the usage that misses the period's cutoff."""
    requests = Warehouse(spark, data_dir).logged_requests(period)
    return measure_delivery_lag(requests, period.closes_at(DELIVERY_GRACE_PERIOD))


def find_log_gaps(
    requests: DataFrame, period: Period, min_expected: int = 20
) -> DataFrame:
    """Find each range of consecutive hours in the period for which an edge has no requests.

    Edges and their baseline rates are derived from requests of all dates, so an edge with none in
    the period gets a single gap spanning it. `expected_requests` is the gap length times the edge's
    mean rate over its active hours. `is_suspicious` is true when that is at least `min_expected`;
    shorter gaps may occur by chance. The window runs over one row per edge and hour.
    """
    period_hours = ceil(period.seconds / _SECONDS_PER_HOUR)
    hour_index = F.floor(seconds_since(period.start, F.col("ts")) / _SECONDS_PER_HOUR)
    hourly_counts = requests.groupBy("edge", hour_index.alias("hour")).count()
    edge_window = Window.partitionBy("edge")
    ordered_window = edge_window.orderBy("hour")

    def clamp_gap(start: Column, end: Column) -> Column:
        return F.struct(
            F.greatest(start, F.lit(0)).alias("start"),
            F.least(end, F.lit(period_hours)).alias("end"),
        )

    gaps = F.array(
        clamp_gap(F.col("hour") + 1, F.lead("hour").over(ordered_window)),
        F.when(
            F.row_number().over(ordered_window) == 1, clamp_gap(F.lit(0), F.col("hour"))
        ),
    )
    gap_start = timestamp_literal(period.start) + F.col("start").cast("interval hour")
    gap_hours = F.col("end") - F.col("start")
    return (
        hourly_counts.withColumns(
            {"gaps": gaps, "usual": F.avg("count").over(edge_window)}
        )
        .select("edge", "usual", F.inline("gaps"))
        .filter(gap_hours > 0)
        .select(
            "edge",
            gap_start.alias("silent_from"),
            gap_hours.alias("silent_hours"),
            (F.col("usual") * gap_hours).alias("expected_requests"),
        )
        .withColumn("is_suspicious", F.col("expected_requests") >= min_expected)
    )


def edge_log_gaps(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    min_expected: int = 20,
) -> DataFrame:
    """Report the hours that would go unbilled because an edge site's logs appear to be missing."""
    requests = logs.filter_requests(Warehouse(spark, data_dir).classified_lines())
    return find_log_gaps(requests, period, min_expected)


def draw_audit_sample(requests: DataFrame, sample_size: int = 20) -> DataFrame:
    """Sample each domain's `sample_size` requests with the lowest SHA-256 hashes.

    The hash input is `<file_name>:<line_no>`, so the sample is reproducible from the logs alone.
    Each domain's `weight` values sum to its request count. Requests are materialized once, without
    the raw line text.
    """
    projected = materialize_as_parquet(
        requests.select("file_name", "line_no", "domain", "bytes")
    )
    sample_hash = F.sha2(F.concat_ws(":", "file_name", "line_no"), 256)
    sample = top_n_per_group(
        projected.withColumn("ticket", sample_hash), ["domain"], ["ticket"], sample_size
    )
    weight = F.col("count") / F.least("count", F.lit(sample_size))
    return sample.join(projected.groupBy("domain").count(), "domain").select(
        *projected.columns, weight.alias("weight")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return a reproducible, weighted sample of each domain's log lines for billing disputes."""
    warehouse = Warehouse(spark, data_dir)
    sample = materialize_as_parquet(
        draw_audit_sample(warehouse.logged_requests(period))
    )
    sample_with_text = join_lookup(
        warehouse.log_lines(), sample, "file_name", "line_no"
    )
    return sample_with_text.select(*sample.columns, "line")
