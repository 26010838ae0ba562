"""Rankings of domains and objects by bandwidth. Ties are broken by name, in code point order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import settings
from edgemeter.defaults import BILLING_MONTH
from edgemeter.functions.fields import extract_uri_path
from edgemeter.operators.ranking import top_n_per_group, with_running_sum
from edgemeter.operators.usage import usage_aggregates, aggregate_usage
from edgemeter.period import Period
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.scratch import checkpoint_eagerly


def rank_domains_in_regions(totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` domains by bytes in each region, with their share of the region total."""
    totals = checkpoint_eagerly(totals)
    top_domains = top_n_per_group(
        totals, ["region"], [F.desc("bytes_out"), "domain"], n
    )
    region_totals = totals.groupBy("region").agg(
        F.sum("bytes_out").alias("region_bytes")
    )
    byte_share = F.try_divide("bytes_out", "region_bytes").alias("byte_share")
    return top_domains.join(region_totals, "region").select(
        "region", "place", "domain", "bytes_out", "request_count", byte_share
    )


def top_domains_per_region(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report the top ten domains by bytes served in each billing region."""
    warehouse = Warehouse(spark, data_dir)
    requests = warehouse.with_region(warehouse.feed_requests(period))
    return rank_domains_in_regions(aggregate_usage(requests, "region", "domain"))


def rank_objects(requests: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` paths by bytes for each domain, ignoring query strings."""
    path = extract_uri_path(F.col("uri"), settings.host_suffix(requests.sparkSession))
    object_totals = requests.groupBy("domain", path.alias("path")).agg(
        *usage_aggregates(), F.count_distinct("client_ip").alias("clients")
    )
    return top_n_per_group(
        object_totals, ["domain"], [F.desc("bytes_out"), "path"], n
    ).select("domain", "place", "path", "bytes_out", "request_count", "clients")


def top_objects_per_domain(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report the top five objects by bandwidth for each domain."""
    return rank_objects(Warehouse(spark, data_dir).feed_requests(period))


def rank_all_domains(totals: DataFrame) -> DataFrame:
    """Return each domain's rank (`place`) by bytes, with cumulative bytes and cumulative share."""
    ranked = with_running_sum(
        totals, "bytes_out", keys=[], order=[F.desc("bytes_out"), "domain"]
    )
    return ranked.select(
        "domain",
        F.col("running_count").alias("place"),
        "bytes_out",
        F.col("running_sum").alias("cumulative_bytes"),
        F.try_divide("running_sum", "group_sum").alias("cumulative_share"),
    )


def usage_concentration(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report all domains by bandwidth, with cumulative shares to show traffic concentration."""
    requests = Warehouse(spark, data_dir).logged_requests(period)
    return rank_all_domains(aggregate_usage(requests, "domain"))
