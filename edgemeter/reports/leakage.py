"""Reconciliation of served and billed usage: unbilled, double-billed or billed in another region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH
from edgemeter.functions.text import normalize_country, normalize_domain
from edgemeter.model import BANDWIDTH_METRIC, REQUEST_METRIC
from edgemeter.operators.events import explode_event_kinds
from edgemeter.operators.joins import join_lookup
from edgemeter.operators.usage import usage_aggregates, sum_where, aggregate_usage
from edgemeter.period import Period
from edgemeter.sources.warehouse import Warehouse


def reconcile_usage(totals: DataFrame, registrations: DataFrame) -> DataFrame:
    """Reconcile all 16 metric/region pairs: billed = served - unregistered + billed_again."""
    registration_counts = registrations.groupBy("domain").agg(
        F.count("*").alias("times")
    )
    metrics = [
        F.col("bytes_out").alias(BANDWIDTH_METRIC),
        F.col("request_count").alias(REQUEST_METRIC),
    ]
    amounts = totals.join(registration_counts, "domain", "left").unpivot(
        ["region", "times"], metrics, "metric", "amount"
    )
    all_event_kinds = explode_event_kinds(
        totals.sparkSession.range(1, numPartitions=1)
    ).drop("id")
    amount = F.col("amount")
    num_registrations = F.col("times")
    return (
        amounts.unionByName(all_event_kinds, allowMissingColumns=True)
        .fillna(0, ["times", "amount"])
        .groupBy("metric", "region")
        .agg(
            F.sum(amount).alias("served"),
            sum_where(num_registrations == 0, "amount").alias("unregistered"),
            F.sum(amount * F.greatest(num_registrations - 1, F.lit(0))).alias(
                "billed_again"
            ),
            F.sum(amount * num_registrations).alias("billed"),
        )
    )


def reconcile_served_and_billed(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report the difference between served and billed usage per metric and region."""
    warehouse = Warehouse(spark, data_dir)
    requests = warehouse.with_region(warehouse.logged_requests(period))
    return reconcile_usage(
        aggregate_usage(requests, "domain", "region"), warehouse.registrations()
    )


def find_unregistered_domains(
    requests: DataFrame, registrations: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return each unregistered domain's traffic and its last known project in the exports."""
    traffic = requests.groupBy("domain").agg(
        *usage_aggregates(), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    last_owners = (
        exports.filter(F.col("project_id").isNotNull())
        .groupBy("domain", "exported_at")
        .agg(F.min("project_id").alias("project_id"))
        .groupBy("domain")
        .agg(
            F.max("exported_at").alias("last_listed_at"),
            F.max_by("project_id", "exported_at").alias("last_project_id"),
        )
    )
    return (
        _filter_unregistered(traffic, registrations)
        .select("domain", "request_count", "bytes_out", "first_ts", "last_ts")
        .join(last_owners, "domain", "left")
    )


def unregistered_traffic(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report the unbilled traffic of each unregistered domain, with its last known owner."""
    warehouse = Warehouse(spark, data_dir)
    exports = warehouse.table("registry_exports")
    return find_unregistered_domains(
        warehouse.logged_requests(period), warehouse.registrations(), exports
    )


def match_misspelled_domains(totals: DataFrame, registrations: DataFrame) -> DataFrame:
    """Match each unregistered domain to the registered domains with the same normalized name.

    Both sides hold distinct domains and are equi-joined, so the join cost scales with the number of
    pairs returned. `candidates` is the number of matches for the logged domain.
    """
    normalized_domain = normalize_domain(F.col("domain")).alias("plain")
    registered = (
        _get_registered_domains(registrations)
        .select(normalized_domain, F.col("domain").alias("registered_domain"))
        .filter(F.col("plain") != "")
    )
    match_counts = registered.groupBy("plain").agg(F.count("*").alias("candidates"))
    unregistered = _filter_unregistered(totals, registrations).select(
        "*", normalized_domain
    )
    return join_lookup(
        join_lookup(unregistered, match_counts, "plain"), registered, "plain"
    ).select(
        F.col("domain").alias("logged_domain"),
        "registered_domain",
        "request_count",
        "bytes_out",
        "candidates",
    )


def near_miss_domains(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report unbilled domains that match a registered domain after normalization."""
    warehouse = Warehouse(spark, data_dir)
    totals = aggregate_usage(warehouse.logged_requests(period), "domain")
    return match_misspelled_domains(totals, warehouse.registrations())


def find_double_billing(totals: DataFrame, registrations: DataFrame) -> DataFrame:
    """Find domains with multiple registrations and the excess usage billed beyond the first."""
    extra_registrations = F.col("registrations") - 1
    return (
        registrations.groupBy("domain")
        .agg(
            F.count("*").alias("registrations"),
            F.count_distinct("project_id").alias("projects"),
        )
        .filter(extra_registrations > 0)
        .join(totals, "domain", "left")
        .fillna(0, ["bytes_out", "request_count"])
        .withColumn("excess_bytes", F.col("bytes_out") * extra_registrations)
        .withColumn("excess_requests", F.col("request_count") * extra_registrations)
    )


def double_billed_domains(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report usage that is billed more than once because a domain has multiple registrations."""
    warehouse = Warehouse(spark, data_dir)
    totals = aggregate_usage(warehouse.usage_records(period), "domain")
    return find_double_billing(totals, warehouse.registrations())


def find_unmapped_countries(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate usage per unmapped country value and suggest a region from its normalized form."""
    suggestions = countries.select(
        F.col("country").alias("tidied"), F.col("region").alias("suggested_region")
    )
    unmapped = (
        join_lookup(requests, countries, "country", how="left_anti")
        .groupBy("country")
        .agg(*usage_aggregates(), F.count_distinct("domain").alias("domains"))
        .withColumn("tidied", normalize_country(F.col("country")))
    )
    return join_lookup(unmapped, suggestions, "tidied", how="left").select(
        "country", "request_count", "bytes_out", "domains", "suggested_region"
    )


def unmapped_countries(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report values missing from the country map, with their usage and a suggested region."""
    warehouse = Warehouse(spark, data_dir)
    return find_unmapped_countries(
        warehouse.logged_requests(period), warehouse.countries()
    )


def measure_remapping(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate each domain's usage from countries whose first and last region mappings differ."""
    remapped = countries.filter(F.col("first_region") != F.col("region")).select(
        "country",
        F.col("first_region").alias("old_region"),
        F.col("region").alias("new_region"),
    )
    group_keys = ("domain", "old_region", "new_region")
    return (
        join_lookup(requests, remapped, "country")
        .groupBy(*group_keys)
        .agg(*usage_aggregates(), F.count_distinct("country").alias("countries"))
        .select(*group_keys, "request_count", "bytes_out", "countries")
    )


def country_remap_impact(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report usage that changes region because later country map entries override earlier ones."""
    warehouse = Warehouse(spark, data_dir)
    return measure_remapping(warehouse.logged_requests(period), warehouse.countries())


def _get_registered_domains(registrations: DataFrame) -> DataFrame:
    return registrations.select("domain").distinct()


def _filter_unregistered(
    domain_totals: DataFrame, registrations: DataFrame
) -> DataFrame:
    return domain_totals.join(
        _get_registered_domains(registrations), "domain", "left_anti"
    )
