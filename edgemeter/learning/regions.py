"""Billing region inference for requests whose country is unmapped.

Addresses in the same network usually share a country, so the model counts requests per network and
region. The domain's region distribution acts as a prior with the weight of one request, which
resolves unseen networks and breaks ties. That prior is in turn smoothed by the global distribution.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.defaults import REGION_TRAINING_END
from edgemeter.functions.times import timestamp_literal
from edgemeter.model import REGIONS, UNMAPPED_REGION
from edgemeter.operators.joins import join_lookup
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.scratch import materialize_as_parquet

_CANDIDATE_REGIONS = sorted(set(REGIONS) - {UNMAPPED_REGION})
_FEATURES = ("network", "domain")
_OVERALL = "overall"


def extract_network_prefix(client_ip: Column) -> Column:
    """Return the first three groups of an IPv6 address or first two octets of an IPv4 address."""
    return F.when(
        client_ip.contains(":"), F.substring_index(client_ip, ":", 3)
    ).otherwise(F.substring_index(client_ip, ".", 2))


def fit_regions(training_data: DataFrame) -> DataFrame:
    """Count requests per candidate region for each (`feature`, `value`) pair in a single pass."""
    network = extract_network_prefix(F.col("client_ip"))
    counts = F.array(
        *(F.count_if(F.col("region") == region) for region in _CANDIDATE_REGIONS)
    )
    feature_values = (
        training_data.withColumns({"network": network, _OVERALL: F.lit("")})
        .unpivot("region", [*_FEATURES, _OVERALL], "feature", "value")
        .dropna()
    )
    return materialize_as_parquet(
        feature_values.groupBy("feature", "value").agg(counts.alias("counts")),
        "feature",
    )


def predict_regions(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_region` using only `client_ip` and `domain`; null if the model is empty."""
    overall = model.filter(F.col("feature") == _OVERALL).first()
    if overall is None:
        return requests.withColumn("predicted_region", F.lit(None).cast("string"))

    enriched = requests.withColumn(
        "network", extract_network_prefix(F.col("client_ip"))
    )
    for feature in _FEATURES:
        counts = model.filter(F.col("feature") == feature).select(
            F.col("value").alias(feature), F.col("counts").alias(f"{feature}_counts")
        )
        enriched = join_lookup(enriched, counts, feature, how="left")

    def get_count(feature: str, index: int) -> Column:
        return F.coalesce(F.col(f"{feature}_counts")[index], F.lit(0))

    domain_total = sum(
        get_count("domain", index) for index in range(len(_CANDIDATE_REGIONS))
    )

    def score_region(index: int) -> Column:
        overall_share = overall.counts[index] / sum(overall.counts)
        domain_share = (get_count("domain", index) + overall_share) / (domain_total + 1)
        return get_count("network", index) + domain_share

    candidates = (
        F.struct((-score_region(index)).alias("cost"), F.lit(region).alias("region"))
        for index, region in enumerate(_CANDIDATE_REGIONS)
    )
    return enriched.select(
        *requests.columns, F.least(*candidates)["region"].alias("predicted_region")
    )


def infer_unmapped_region(
    spark: SparkSession, data_dir: str, training_end: datetime = REGION_TRAINING_END
) -> DataFrame:
    """Predict regions for unmapped requests, training on mapped requests before `training_end`.

    Mapped requests from `training_end` onwards are also scored, as a holdout set for evaluation.
    """
    warehouse = Warehouse(spark, data_dir)
    requests = warehouse.with_region(warehouse.feed_requests())
    is_mapped = F.col("region") != UNMAPPED_REGION
    is_training = is_mapped & (F.col("ts") < timestamp_literal(training_end))
    model = fit_regions(requests.filter(is_training))
    predictions = predict_regions(requests.filter(~is_training), model)
    return predictions.select("record_id", "region", "predicted_region")
