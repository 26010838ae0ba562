"""Aggregate usage and join it to registrations.

Usage has three schemas. *Totals* have `bytes_out` and `request_count` per key. A *profile* has one
row per domain, with two maps that cover all eight regions. A *snapshot* is a profile with one row
per registration, including idle ones.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.model import REGIONS
from edgemeter.operators.joins import join_lookup

# Profile map column -> the totals column that it breaks down by region.
PROFILE_MAPS = {"bytes_by_region": "bytes_out", "requests_by_region": "request_count"}


def usage_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute totals from usage records."""
    return [F.sum("bytes").alias("bytes_out"), F.count("*").alias("request_count")]


def usage_rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up existing totals."""
    return [F.sum(metric).alias(metric) for metric in PROFILE_MAPS.values()]


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum `value_col` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))


def all_regions() -> Column:
    """Return `REGIONS` as an array literal."""
    return F.lit(list(REGIONS))


def region_map(values: list[Column]) -> Column:
    """Build a map column keyed by region. `values` must be in `REGIONS` order."""
    return F.map_from_arrays(all_regions(), F.array(*values))


def aggregate_usage(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute totals per key. Partial aggregation keeps hot keys from skewing the shuffle."""
    return records.groupBy(*keys).agg(*usage_aggregates())


def to_profile(totals: DataFrame) -> DataFrame:
    """Pivot totals by domain and region into one row per domain, summing over any other keys."""
    region_maps = (
        region_map(
            [sum_where(F.col("region") == region, metric) for region in REGIONS]
        ).alias(name)
        for name, metric in PROFILE_MAPS.items()
    )
    return totals.groupBy("domain").agg(*region_maps)


def flatten_profile(profile: DataFrame) -> DataFrame:
    """Explode each profile or snapshot row into eight rows of totals, one per region."""
    metric_cols = {
        metric: F.col(name)[F.col("region")] for name, metric in PROFILE_MAPS.items()
    }
    per_region = profile.withColumn("region", F.explode(all_regions()))
    return per_region.withColumns(metric_cols).drop(*PROFILE_MAPS)


def profile_rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum profile maps by region."""
    return [
        region_map([F.sum(F.col(name)[region]) for region in REGIONS]).alias(name)
        for name in PROFILE_MAPS
    ]


def merge_profiles(*profiles: DataFrame) -> DataFrame:
    """Sum several periods' profiles by domain. Usage in overlapping seconds is double-counted."""
    return (
        reduce(DataFrame.unionByName, profiles)
        .groupBy("domain")
        .agg(*profile_rollup_aggregates())
    )


def get_active_registrations(registrations: DataFrame, usage: DataFrame) -> DataFrame:
    """Inner-join each registration to its domain's full usage, dropping unregistered domains."""
    return join_lookup(registrations, usage, "domain")


def get_idle_registrations(registrations: DataFrame, usage: DataFrame) -> DataFrame:
    """Return registrations whose domain is not in `usage`. Zero-byte requests count as activity."""
    return join_lookup(
        registrations, usage.select("domain").distinct(), "domain", how="left_anti"
    )


def with_zero_usage(registrations: DataFrame) -> DataFrame:
    """Add zero-filled profile maps to each registration."""
    return registrations.withColumns({name: _zero_usage_map() for name in PROFILE_MAPS})


def to_snapshot(registrations: DataFrame, profile: DataFrame) -> DataFrame:
    """Return exactly one row per registration using a single left join, zero-filling idle ones."""
    joined = join_lookup(registrations, profile, "domain", how="left")
    return joined.withColumns(
        {name: F.coalesce(name, _zero_usage_map()) for name in PROFILE_MAPS}
    )


def _zero_usage_map() -> Column:
    return region_map([F.lit(0).cast("bigint")] * len(REGIONS))


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum `bytes_out` and `request_count`, grouping by all other columns."""
    return totals.groupBy(*totals.drop("bytes_out", "request_count").columns).agg(
        *usage_rollup_aggregates()
    )
