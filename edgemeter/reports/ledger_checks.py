"""Data quality checks on the billing events emitted by previous runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.functions.fields import parse_period_bound
from edgemeter.functions.times import to_ordinal_seconds
from edgemeter.model import CHARGE_FIELDS, METRICS, REGIONS
from edgemeter.operators.columns import with_column_once
from edgemeter.operators.events import event_kinds, is_complete_event
from edgemeter.operators.joins import join_lookup
from edgemeter.sources.warehouse import Warehouse


def find_missing_events(events: DataFrame) -> DataFrame:
    """Find which of the 16 expected events are missing for each project and domain a run billed.

    The event kinds present are aggregated into a bitmask, so only incomplete groups are exploded.
    """
    kind_position = F.array_position(event_kinds(), F.struct("metric", "region")).cast(
        "int"
    )
    # Shift out bit 0, which represents an unknown metric or region.
    present_mask = F.shiftright(
        F.bit_or(F.call_function("shiftleft", F.lit(1), kind_position)), 1
    )
    missing_count = len(METRICS) * len(REGIONS) - F.bit_count("present").cast("bigint")
    return (
        events.filter(is_complete_event())
        .groupBy("run_at", "project_id", "domain")
        .agg(present_mask.alias("present"))
        .filter(missing_count > 0)
        .select("*", F.posexplode(event_kinds()).alias("bit", "kind"))
        .filter(F.bit_get("present", "bit") == 0)
        .select(
            "run_at",
            "project_id",
            "domain",
            "kind.*",
            missing_count.alias("missing_events"),
        )
    )


def ledger_missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that a run should have emitted for a domain and project but did not."""
    return find_missing_events(Warehouse(spark, data_dir).table("billing_ledger"))


def check_coverage(events: DataFrame) -> DataFrame:
    """Check each billed period for gaps or overlaps with earlier ones, per project and domain.

    `finding` is `first`, `adjoining`, `gap` or `overlap`, and `seconds` is the length of the gap or
    overlap. A period that ends before it starts is marked `reversed` and does not affect others.
    The window runs over one row per period, regardless of the number of events and reruns.
    """
    start = to_ordinal_seconds(F.col("period_start"))
    end = to_ordinal_seconds(F.col("period_end"))
    preceding_window = (
        Window.partitionBy("project_id", "domain")
        .orderBy("period_start", "period_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    billed_through = F.col("billed_through")
    finding = F.col("finding")
    return (
        _get_billed_periods(events)
        .withColumn(
            "billed_through", F.max(F.when(start <= end, end)).over(preceding_window)
        )
        .withColumn(
            "finding",
            F.when(end < start, "reversed")
            .when(billed_through.isNull(), "first")
            .when(start <= billed_through, "overlap")
            .when(start == billed_through + 1, "adjoining")
            .otherwise("gap"),
        )
        .withColumn(
            "seconds",
            F.when(finding == "overlap", F.least(end, billed_through) - start + 1)
            .when(finding == "gap", start - billed_through - 1)
            .otherwise(0),
        )
        .drop("billed_through")
    )


def ledger_period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report double-billed or unbilled seconds caused by overlaps or gaps in a domain's periods."""
    return check_coverage(Warehouse(spark, data_dir).table("billing_ledger"))


def measure_corrections(events: DataFrame) -> DataFrame:
    """Compute the billing adjustment per rerun, project, period and metric.

    Every run after a period's first is a rerun. A charge that first appears in a rerun is compared
    with zero, so the first run plus all adjustments equals the merged ledger. As in that ledger,
    duplicate charges within a run resolve to the maximum value. The window runs over one row per
    charge and run.
    """
    complete_events = events.filter(is_complete_event())
    period_keys = ("start_date", "end_date")
    first_runs = complete_events.groupBy(*period_keys).agg(
        F.min("run_at").alias("first_run_at")
    )
    charges = complete_events.groupBy(*CHARGE_FIELDS, "run_at").agg(
        F.max("value").alias("value")
    )
    prev_value = F.lag("value", default=0).over(
        Window.partitionBy(*CHARGE_FIELDS).orderBy("run_at")
    )
    return (
        join_lookup(
            charges.withColumn("change", F.col("value") - prev_value),
            first_runs,
            *period_keys
        )
        .filter(F.col("run_at") > F.col("first_run_at"))
        .filter(F.col("change") != 0)
        .groupBy("run_at", "project_id", "start_date", "end_date", "metric")
        .agg(F.count("*").alias("changed_events"), F.sum("change").alias("adjustment"))
    )


def ledger_rerun_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each rerun changed a project's billed usage for a period."""
    return measure_corrections(Warehouse(spark, data_dir).table("billing_ledger"))


def _get_billed_periods(events: DataFrame) -> DataFrame:
    """Return the distinct, parseable billing periods of each project and domain.

    Deduplicating before parsing is safe because each timestamp has only one valid string form.
    """
    return (
        events.filter(is_complete_event())
        .select("project_id", "domain", "start_date", "end_date")
        .distinct()
        .transform(
            with_column_once, "period_start", parse_period_bound(F.col("start_date"))
        )
        .transform(
            with_column_once, "period_end", parse_period_bound(F.col("end_date"))
        )
        .drop("start_date", "end_date")
        .dropna()
    )
