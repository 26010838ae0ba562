"""Per-domain traffic reports: usage by HTTP status, bot traffic and hotlinking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH
from edgemeter.functions.fields import extract_referer_host
from edgemeter.functions.text import ascii_lower, strip_www
from edgemeter.operators.columns import with_column_once
from edgemeter.operators.joins import join_lookup
from edgemeter.operators.usage import usage_aggregates, sum_where, aggregate_usage
from edgemeter.period import Period
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.scratch import checkpoint_eagerly, materialize_as_parquet

# User agent keywords that identify crawlers and monitors.
_BOT_USER_AGENT_PATTERN = "(?i)bot|crawler|probe|fetch"


def aggregate_by_status(requests: DataFrame) -> DataFrame:
    """Aggregate usage by domain, method and status class, with the share of domain requests."""
    status = F.col("status")
    status_class = F.when(
        status.between(100, 599), F.concat(F.floor(status / 100), F.lit("xx"))
    )
    keys = ("domain", "method", "status_class")
    classified = requests.withColumn("status_class", status_class.otherwise("other"))
    totals = checkpoint_eagerly(aggregate_usage(classified, *keys))
    # Clients can send any text as a method, so a per-domain window partition could be too large.
    domain_totals = totals.groupBy("domain").agg(
        F.sum("request_count").alias("domain_requests")
    )
    share = (F.col("request_count") / F.col("domain_requests")).alias("request_share")
    return join_lookup(totals, domain_totals, "domain").select(
        *keys, "request_count", "bytes_out", share
    )


def usage_by_status(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report each domain's usage for a period by HTTP method and status class."""
    return aggregate_by_status(Warehouse(spark, data_dir).feed_requests(period))


def measure_bot_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate total usage and bot usage per domain.

    If an IP address sent any request with a bot user agent, to any domain, all of its requests
    count as bot traffic.
    """
    has_bot_user_agent = F.col("user_agent").rlike(_BOT_USER_AGENT_PATTERN)
    # Materialize for accurate size statistics: the bot IPs are usually few enough to broadcast.
    bot_ips = materialize_as_parquet(
        requests.filter(has_bot_user_agent).select("client_ip").dropna().distinct()
    )
    bot_lookup = bot_ips.withColumn("robot_ip", F.col("client_ip"))
    is_bot = F.col("robot_ip").isNotNull() | (
        F.col("client_ip").isNull() & has_bot_user_agent
    )
    return (
        join_lookup(requests, bot_lookup, "client_ip", how="left")
        .groupBy("domain")
        .agg(
            F.count("*").alias("request_count"),
            F.sum("bytes").alias("bytes_out"),
            F.count_if(is_bot).alias("robot_requests"),
            sum_where(is_bot, "bytes").alias("robot_bytes"),
            F.count_distinct("robot_ip").alias("robot_clients"),
        )
    )


def robot_usage(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report how much of each domain's usage comes from crawlers and monitors."""
    return measure_bot_traffic(Warehouse(spark, data_dir).feed_requests(period))


def find_hotlinks(requests: DataFrame) -> DataFrame:
    """Aggregate usage by domain and external referer host.

    The comparison of host and domain ignores case and a leading `www.`.
    """
    host = F.col("referer_host")
    is_external = strip_www(host) != strip_www(ascii_lower(F.col("domain")))
    return (
        with_column_once(
            requests,
            "referer_host",
            ascii_lower(extract_referer_host(F.col("referer"))),
        )
        .filter((host != "") & is_external)
        .groupBy("domain", "referer_host")
        .agg(*usage_aggregates(), F.count_distinct("client_ip").alias("clients"))
        .select("domain", "referer_host", "request_count", "bytes_out", "clients")
    )


def hotlinked_bandwidth(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report the usage caused by external sites that hotlink each domain's content."""
    return find_hotlinks(Warehouse(spark, data_dir).feed_requests(period))
