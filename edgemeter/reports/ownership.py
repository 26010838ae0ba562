"""Domain ownership history, derived from timestamped registry exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH
from edgemeter.model import REGISTRATION_FIELDS
from edgemeter.operators.graph import find_component_roots
from edgemeter.operators.joins import join_lookup
from edgemeter.operators.registry import build_export_calendar
from edgemeter.operators.usage import usage_rollup_aggregates, aggregate_usage
from edgemeter.period import Period
from edgemeter.sources.warehouse import Warehouse

_OWNER_SHARDS = 256


def compare_exports(exports: DataFrame) -> DataFrame:
    """Find the domains whose set of entries changed since the previous export.

    Each entry is counted as `after` in its own export and as `before` in the next, which reduces
    the diff to an aggregation regardless of how many entries a domain has.
    """
    domain_entries = exports.filter(F.col("domain").isNotNull())
    entries = join_lookup(
        domain_entries, build_export_calendar(exports), "exported_at"
    ).select(
        *REGISTRATION_FIELDS,
        F.when(F.col("export_no") > 1, F.col("exported_at")).alias("after"),
        F.col("next_exported_at").alias("before"),
    )
    entry_presence = (
        entries.unpivot(
            list(REGISTRATION_FIELDS), ["before", "after"], "side", "exported_at"
        )
        .filter(F.col("exported_at").isNotNull())
        .groupBy("exported_at", *REGISTRATION_FIELDS)
        .agg(
            *(
                F.bool_or(F.col("side") == side).alias(side)
                for side in ("before", "after")
            )
        )
    )
    project_diffs = entry_presence.groupBy("exported_at", "domain", "project_id").agg(
        F.count_if("before").alias("before"),
        F.count_if("after").alias("after"),
        F.bool_or(F.col("before") != F.col("after")).alias("differs"),
    )
    change_type = (
        F.when(F.sum("before") == 0, "added")
        .when(F.sum("after") == 0, "removed")
        .when(F.min(F.least("before", "after")) == 0, "moved")
        .when(F.bool_or("differs"), "edited")
    )
    return (
        project_diffs.groupBy("exported_at", "domain")
        .agg(
            change_type.alias("change_type"),
            F.sum("before").alias("entries_before"),
            F.sum("after").alias("entries_after"),
        )
        .filter(F.col("change_type").isNotNull())
    )


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report domains added, removed, moved or edited between consecutive registry exports."""
    return compare_exports(Warehouse(spark, data_dir).table("registry_exports"))


def attribute_to_owners(
    requests: DataFrame, exports: DataFrame, period: Period
) -> DataFrame:
    """Attribute the period's usage to each project that owned the domain at request time.

    This is an as-of join to the latest export at or before each request. Usage with no owner in
    that export gets a null project. Requests are pre-aggregated per export before the registry
    join, which is sharded by project so that it scales to any number of projects per domain.
    """
    dated_requests = requests.withColumn("day", F.to_date("ts"))
    with_candidates = join_lookup(
        dated_requests, _get_active_exports_by_day(exports, period), "day", how="left"
    )
    active_export = F.array_max(
        F.filter("exports", lambda exported_at: exported_at <= F.col("ts"))
    )
    totals = aggregate_usage(
        with_candidates, active_export.alias("exported_at"), "domain", "region"
    )
    join_keys = ["exported_at", "domain"]
    shard = F.pmod(F.xxhash64("project_id"), F.lit(_OWNER_SHARDS))
    owners = (
        exports.select(*join_keys, "project_id")
        .dropna()
        .distinct()
        .withColumn("shard", shard)
    )
    return (
        totals.join(owners.select(*join_keys, "shard").distinct(), join_keys, "left")
        .join(owners, [*join_keys, "shard"], "left")
        .groupBy("project_id", "domain", "region")
        .agg(*usage_rollup_aggregates())
    )


def usage_by_owner_at_time(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report usage by the project that owned the domain at request time, not its current owner."""
    warehouse = Warehouse(spark, data_dir)
    requests = warehouse.with_region(warehouse.feed_requests(period))
    return attribute_to_owners(requests, warehouse.table("registry_exports"), period)


def group_projects(exports: DataFrame) -> DataFrame:
    """Group projects into connected components linked by shared domains or accounts.

    `group_id` is the component's minimum project ID. Projects that share a value are linked to the
    minimum ID among them rather than pairwise, so a reseller adds only one link per project.
    """
    project_entries = exports.filter(F.col("project_id").isNotNull())
    link_keys = (
        project_entries.unpivot(
            "project_id", ["domain", "account_ref"], "kind", "value"
        )
        .filter(F.col("value") != "")
        .distinct()
    )
    hubs = link_keys.groupBy("kind", "value").agg(F.min("project_id").alias("hub"))
    roots = find_component_roots(
        join_lookup(link_keys, hubs, "kind", "value"), "project_id", "hub"
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    members = (
        project_entries.select("project_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "project_id"), "project_id", "left")
        .withColumn("group_id", F.coalesce("root", "project_id"))
    )
    return join_lookup(members, non_root_counts, "group_id", how="left").select(
        "project_id",
        "group_id",
        (F.coalesce("others", F.lit(0)) + 1).alias("group_size"),
    )


def linked_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report projects linked by shared accounts or domains, to help resolve double billing."""
    return group_projects(Warehouse(spark, data_dir).table("registry_exports"))


def _get_active_exports_by_day(exports: DataFrame, period: Period) -> DataFrame:
    """Return the timestamps of the `exports` active at any point on each `day` of the period."""
    first_day = F.greatest(F.to_date("exported_at"), F.lit(period.start.date()))
    last_day = F.least(F.to_date("next_exported_at"), F.lit(period.end.date()))
    return (
        build_export_calendar(exports)
        .filter(first_day <= last_day)
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .groupBy("day")
        .agg(F.collect_list("exported_at").alias("exports"))
    )
