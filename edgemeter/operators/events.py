"""Build billing events: two metrics in eight regions per registration, including zero usage."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.functions.text import to_tsv_line, uuid_from_hex
from edgemeter.model import (
    BANDWIDTH_METRIC,
    EVENT_FIELDS,
    METRICS,
    OFFER_MODEL,
    REGIONS,
    REGISTRATION_FIELDS,
    REQUEST_METRIC,
)
from edgemeter.operators.columns import split_fields
from edgemeter.operators.ranking import with_row_number
from edgemeter.operators.usage import sum_where
from edgemeter.period import Period
from edgemeter.storage.scratch import checkpoint_eagerly


def event_kinds() -> Column:
    """Return the 16 (metric, region) pairs as a literal array."""
    return F.array(
        *(
            F.struct(F.lit(metric).alias("metric"), F.lit(region).alias("region"))
            for metric in METRICS
            for region in REGIONS
        )
    )


def explode_event_kinds(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `metric` and `region`."""
    return df.select("*", F.inline(event_kinds()))


def event_value(bytes_map_col: str, requests_map_col: str) -> Column:
    """Look up a row's `region` in the profile map for its `metric`."""
    is_bandwidth = F.col("metric") == BANDWIDTH_METRIC
    by_region = F.when(is_bandwidth, F.col(bytes_map_col)).otherwise(
        F.col(requests_map_col)
    )
    return by_region[F.col("region")]


def unpivot_snapshot(snapshot: DataFrame) -> DataFrame:
    """Unpivot each snapshot row into 16 rows of `metric`, `region` and `value`."""
    map_cols = ("bytes_by_region", "requests_by_region")
    return (
        explode_event_kinds(snapshot)
        .withColumn("value", event_value(*map_cols))
        .drop(*map_cols)
    )


def with_period_fields(events: DataFrame, period: Period) -> DataFrame:
    """Add the offer model and the period's start and end dates in their original format."""
    return events.withColumns(
        {
            "offer_model": F.lit(OFFER_MODEL),
            "start_date": F.lit(period.start_date),
            "end_date": F.lit(period.end_date),
        }
    )


def with_random_ids(events: DataFrame) -> DataFrame:
    """Add random UUIDs as each event's `event_id` and `resource_id`."""
    return events.withColumns(
        {"event_id": F.expr("uuid()"), "resource_id": F.expr("uuid()")}
    )


def with_occurrence(registrations: DataFrame, file_order: str) -> DataFrame:
    """Add `occurrence`, a 1-based row number partitioned by all four registration fields."""
    return with_row_number(
        registrations, "occurrence", REGISTRATION_FIELDS, [file_order]
    )


def with_stable_ids(events: DataFrame, period: Period) -> DataFrame:
    """Add a deterministic `event_id` and `resource_id` that are stable across reruns of a period.

    The ids are the two halves of a SHA-256 digest of the registration, its `occurrence`, the
    metric, the region and the period, so other registry or log changes do not affect them.
    """
    key_cols = [*REGISTRATION_FIELDS, "occurrence", "metric", "region"]
    digest = F.sha2(F.concat_ws("\t", *key_cols, F.lit(str(period.padded()))), 256)
    return events.withColumns(
        {
            "event_id": uuid_from_hex(F.substring(digest, 1, 32)),
            "resource_id": uuid_from_hex(F.substring(digest, 33, 32)),
        }
    )


def to_billing_events(
    snapshot: DataFrame, period: Period, stable_ids: bool = False
) -> DataFrame:
    """Convert a period's snapshot to complete billing events, with columns in file order."""
    if stable_ids:
        # Duplicate registrations have identical usage, so any fixed order works as a tiebreaker.
        indexed = checkpoint_eagerly(
            snapshot.withColumn("row_id", F.monotonically_increasing_id())
        )
        events = with_stable_ids(
            unpivot_snapshot(with_occurrence(indexed, "row_id")), period
        )
    else:
        events = with_random_ids(unpivot_snapshot(snapshot))
    return with_period_fields(events, period).select(*EVENT_FIELDS)


def summarize_events(events: DataFrame) -> DataFrame:
    """Compute per-project control totals. A full run has 16 events and 32 ids per registration."""
    # Each event explodes into one row per id. Total only the first to avoid double counting.
    id_cols = F.posexplode(F.array("event_id", "resource_id")).alias("id_no", "id")
    exploded = events.select("*", id_cols)
    is_first_id = F.col("id_no") == 0
    return exploded.groupBy("project_id").agg(
        F.count_if(is_first_id).alias("event_count"),
        F.count_distinct("id").alias("distinct_ids"),
        sum_where(is_first_id & (F.col("metric") == BANDWIDTH_METRIC), "value").alias(
            "bytes_out"
        ),
        sum_where(is_first_id & (F.col("metric") == REQUEST_METRIC), "value").alias(
            "request_count"
        ),
    )


def is_complete_event() -> Column:
    """Return whether all fields of a stored event are non-null. Truncated events are not billed."""
    return reduce(and_, (F.col(name).isNotNull() for name in EVENT_FIELDS))


def format_event_line() -> Column:
    """Format an event for the billing system as 11 unquoted, tab-separated fields."""
    return to_tsv_line(*map(F.col, EVENT_FIELDS))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse lines produced by `format_event_line`. Empty text fields stay empty strings."""
    events = split_fields(lines, EVENT_FIELDS).select(*EVENT_FIELDS)
    return events.withColumn("value", F.col("value").try_cast("bigint"))
