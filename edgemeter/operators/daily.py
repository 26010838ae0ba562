"""Reconstruct daily usage from the snapshots saved by previous daily runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.model import REGIONS
from edgemeter.operators.joins import join_lookup
from edgemeter.operators.usage import PROFILE_MAPS, all_regions, region_map
from edgemeter.storage.scratch import materialize_as_parquet

_USAGE_COLUMNS = tuple(PROFILE_MAPS.values())


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the rows from each date's latest run, with `by_region` converted to profile maps."""
    maps = {
        name: F.map_from_arrays(all_regions(), usage_col)
        for name, usage_col in PROFILE_MAPS.items()
    }
    return _get_latest_counters(snapshots).withColumns(maps).drop(*_USAGE_COLUMNS)


def build_daily_profiles(snapshots: DataFrame) -> DataFrame:
    """Build one usage profile per domain and `usage_date`."""
    maps = (
        region_map(_daily_region_aggregates(usage_col)).alias(name)
        for name, usage_col in PROFILE_MAPS.items()
    )
    return _get_latest_counters(snapshots).groupBy("domain", "usage_date").agg(*maps)


def daily_totals(snapshots: DataFrame) -> DataFrame:
    """Sum `bytes_out` and `request_count` across regions per domain and `usage_date`."""
    totals = (
        sum(_daily_region_aggregates(usage_col)).alias(usage_col)
        for usage_col in _USAGE_COLUMNS
    )
    return _get_latest_counters(snapshots).groupBy("domain", "usage_date").agg(*totals)


def _daily_region_aggregates(usage_col: str) -> list[Column]:
    """Return one max aggregate per region, as a domain's rows for a day repeat the same traffic."""
    counters = F.col(usage_col)
    return [F.max(counters[index]) for index in range(len(REGIONS))]


def _get_latest_counters(snapshots: DataFrame) -> DataFrame:
    latest_runs = snapshots.groupBy("usage_date").agg(F.max("run_at").alias("run_at"))
    latest = join_lookup(
        snapshots,
        materialize_as_parquet(latest_runs),
        "usage_date",
        "run_at",
        how="left_semi",
    )
    return latest.withColumns(
        {usage_col: _region_counters(usage_col) for usage_col in _USAGE_COLUMNS}
    ).drop("by_region")


def _region_counters(usage_col: str) -> Column:
    """Return a row's maximum counter for each region, in `REGIONS` order, defaulting to 0.

    Nearly every row lists exactly the eight regions in that order, so a fast path skips the search.
    """

    def max_for_region(region: Column) -> Column:
        return F.array_max(
            F.filter("by_region", lambda entry: entry["region"] == region)[usage_col]
        )

    is_canonical_order = F.col("by_region.region") == all_regions()
    counters = F.when(is_canonical_order, F.col("by_region")[usage_col]).otherwise(
        F.transform(all_regions(), max_for_region)
    )
    return F.transform(counters, lambda counter: F.coalesce(counter, F.lit(0)))
