"""Billed usage by customer. As in billing, a domain is counted once per registration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH
from edgemeter.operators.joins import join_lookup
from edgemeter.operators.usage import (
    get_active_registrations,
    usage_rollup_aggregates,
    aggregate_usage,
)
from edgemeter.period import Period
from edgemeter.sources.warehouse import Warehouse


def roll_up_accounts(totals: DataFrame, registrations: DataFrame) -> DataFrame:
    """Roll up per-domain totals to each `level`: domain, project, account and total."""
    hierarchy = ("account_ref", "project_id", "domain")
    level = (
        F.when(F.grouping("domain") == 0, "domain")
        .when(F.grouping("project_id") == 0, "project")
        .when(F.grouping("account_ref") == 0, "account")
        .otherwise("total")
    )
    return (
        join_lookup(registrations, totals, "domain", how="left")
        .fillna(0, ["bytes_out", "request_count"])
        .rollup(*hierarchy)
        .agg(
            level.alias("level"),
            F.count("*").alias("registrations"),
            F.count_if(F.col("request_count") == 0).alias("idle_registrations"),
            *usage_rollup_aggregates(),
        )
        .select(
            "level",
            *hierarchy,
            "registrations",
            "idle_registrations",
            "bytes_out",
            "request_count",
        )
    )


def account_usage_rollup(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return a period's billed usage by domain, with subtotals per project and account."""
    warehouse = Warehouse(spark, data_dir)
    totals = aggregate_usage(warehouse.usage_records(period), "domain")
    return roll_up_accounts(totals, warehouse.registrations())


def cube_ssl_and_region(totals: DataFrame, registrations: DataFrame) -> DataFrame:
    """Aggregate totals per domain and region into a cube over SSL type and region."""
    return (
        get_active_registrations(registrations, totals)
        .cube("ssl_type", "region")
        .agg(
            *usage_rollup_aggregates(),
            F.count_distinct("domain").alias("domains"),
            F.count_distinct("project_id").alias("projects"),
        )
    )


def usage_by_ssl_and_region(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return a period's billed usage by SSL type and region, with all subtotals."""
    warehouse = Warehouse(spark, data_dir)
    return cube_ssl_and_region(
        warehouse.regional_usage(period), warehouse.registrations()
    )


def compute_daily_running_totals(
    requests: DataFrame, registrations: DataFrame, period: Period
) -> DataFrame:
    """Compute a period's daily usage and running totals per project, zero-filling missing days."""
    projects = registrations.select("project_id").distinct()
    date_spine = projects.withColumn("usage_date", F.explode(period.dates()))
    daily_usage = aggregate_usage(
        requests, "domain", F.to_date("ts").alias("usage_date")
    )
    cumulative_window = Window.partitionBy("project_id").orderBy("usage_date")
    return (
        get_active_registrations(registrations, daily_usage)
        .unionByName(date_spine, allowMissingColumns=True)
        .fillna(0, ["bytes_out", "request_count"])
        .groupBy("project_id", "usage_date")
        .agg(*usage_rollup_aggregates())
        .withColumn("bytes_to_date", F.sum("bytes_out").over(cumulative_window))
        .withColumn("requests_to_date", F.sum("request_count").over(cumulative_window))
    )


def month_to_date_usage(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return each project's daily usage from the live feed, with running totals for the period."""
    warehouse = Warehouse(spark, data_dir)
    return compute_daily_running_totals(
        warehouse.feed_requests(period), warehouse.registrations(), period
    )
