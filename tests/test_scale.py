"""Tests for operator correctness under data skew and for the expected physical plans."""

import re
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgemeter import settings
from edgemeter.catalog import QUERIES
from edgemeter.defaults import BILLING_MONTH
from edgemeter.operators.graph import find_component_roots
from edgemeter.operators.joins import materialize_if_size_uncertain, join_lookup
from edgemeter.operators.ranking import with_running_sum
from edgemeter.plans.inputs import BillingInput
from edgemeter.reports.deliveries import draw_audit_sample
from edgemeter.reports.ownership import attribute_to_owners
from edgemeter.reports.repeats import find_duplicate_files
from edgemeter.sources.archives import assign_tasks_by_size
from edgemeter.sources.warehouse import Warehouse
from tests.support.inputs import make_df
from tests.support.results import assert_rows, to_multiset

LARGE_SCALE_SETTINGS = {
    settings.BROADCAST_LIMIT: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def as_if_large(spark):
    with settings.overridden(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where about half the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN id % 101 END AS key"
    return spark.range(16_000, numPartitions=8).selectExpr(
        key_expr, "id", "id % 7 - 3 AS amount"
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(60).selectExpr("id % 50 AS key", "id AS label")
    joined_df = join_lookup(skewed, lookup_df, "key", how=how)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    def measure_hot_key_skew(lookup_df):
        return largest_partition_share(
            join_lookup(skewed, lookup_df, "key").checkpoint().filter("key = 0")
        )

    assert measure_hot_key_skew(spark.range(101).toDF("key")) <= 0.5
    assert measure_hot_key_skew(skewed.groupBy("key").count()) <= 0.5
    aggressive_skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with settings.overridden(spark, aggressive_skew_join_conf):
        assert measure_hot_key_skew(skewed.groupBy("key").count()) <= 0.25


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_sum_matches_window_function_and_avoids_skew(skewed, keys):
    partition_window = Window.partitionBy(*keys)
    running_window = partition_window.orderBy(F.desc("id"))
    totals = (
        F.count("*").over(running_window),
        F.sum("amount").over(running_window),
        F.sum("amount").over(partition_window),
    )
    result_df = with_running_sum(skewed, "amount", keys, [F.desc("id")]).checkpoint()
    assert to_multiset(result_df) == to_multiset(skewed.select("*", *totals))
    assert largest_partition_share(result_df) < 1.5 / 8


def test_broadcast_decision_uses_in_memory_size_not_file_size(spark, skewed, tmp_path):
    wide_df = spark.range(2000).selectExpr(
        "id AS key", "array(map(1, repeat('x', 5000))) AS label"
    )
    wide_df.coalesce(1).write.parquet(path := str(tmp_path / "lookup"))
    lookup_df = spark.read.parquet(path)
    with settings.overridden(spark, {settings.BROADCAST_LIMIT: "1000000"}):
        assert sum(file.stat().st_size for file in tmp_path.rglob("*")) < 100_000
        assert "Broadcast" not in get_executed_plan(
            join_lookup(skewed, lookup_df, "key")
        )
        assert "Broadcast" in get_executed_plan(
            join_lookup(skewed, lookup_df.limit(100), "key")
        )


def test_lookup_is_materialized_only_when_size_is_uncertain(spark, skewed):
    lookup_df = spark.range(100).toDF("key")
    for limit in ("1", "1000000000"):
        with settings.overridden(spark, {settings.BROADCAST_LIMIT: limit}):
            assert materialize_if_size_uncertain(lookup_df) is lookup_df
    with settings.overridden(spark, {settings.BROADCAST_LIMIT: "10000"}):
        plan = get_executed_plan(
            join_lookup(skewed, materialize_if_size_uncertain(lookup_df), "key")
        )
    assert "Broadcast" in plan and "ExistingRDD" in plan


def test_finds_connected_components_in_long_chain_and_star_graph(spark):
    chain_nodes = Random(0).sample(range(200), 200)
    star_edges = [(1500, node) for node in range(1000, 2000)]
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *star_edges,
        (7000, 7000),
    )
    assert_rows(
        find_component_roots(edges_df, "a", "b"),
        *((node, 0) for node in range(1, 200)),
        *((node, 1000) for node in range(1001, 2000)),
    )


def test_billing_reads_and_parses_each_line_once_without_python_udfs(spark, sample_dir):
    source = BillingInput.from_warehouse(Warehouse(spark, sample_dir))
    plan = get_executed_plan(source.tally(BILLING_MONTH))
    assert plan.count("ReadSchema: struct<file_name:string,line:string>") == 1
    assert plan.count("regexp_extract(") == 1
    # The logs and the country map each need one split and one shuffle.
    assert (plan.count("split("), len(re.findall(r"\bExchange", plan))) == (2, 2)
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan


def test_audit_sample_applies_limit_before_shuffle_and_parses_once(spark, sample_dir):
    sample_df = draw_audit_sample(
        Warehouse(spark, sample_dir).logged_requests(BILLING_MONTH)
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(sample_df))
    assert "regexp_extract(" not in get_executed_plan(sample_df) + get_executed_plan(
        QUERIES["audit_sample"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["top_domains_per_region", "top_objects_per_domain"])
def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, sample_dir)),
    )


def test_finds_duplicate_files_in_two_scans(spark, sample_dir):
    lines_df = Warehouse(spark, sample_dir).log_lines()
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    assert find_duplicate_files(
        lines_df.mapInArrow(count_scanned_rows, lines_df.schema)
    ).collect()
    assert rows_scanned.value == 2 * lines_df.count()


def test_large_archive_is_assigned_dedicated_task():
    assert assign_tasks_by_size([10, 10, 90, 10, 10, 30, 10], 3) == [
        2,
        2,
        0,
        2,
        1,
        1,
        2,
    ]


def test_domain_with_many_owners_is_attributed_once_per_owner(spark):
    export_rows = [(datetime(2024, 3, 1), "shared", f"p{i}") for i in range(1000)]
    exports_df = make_df(
        spark,
        "exported_at timestamp_ntz, domain string, project_id string",
        *export_rows,
    )
    request_rows = [
        (datetime(2024, 3, 2), domain, "EMEA", 5)
        for domain in ("shared", "shared", "stray")
    ]
    requests_df = make_df(
        spark,
        "ts timestamp_ntz, domain string, region string, bytes bigint",
        *request_rows,
    )
    assert_rows(
        attribute_to_owners(requests_df, exports_df, BILLING_MONTH),
        (None, "stray", "EMEA", 5, 1),
        *((project_id, "shared", "EMEA", 10, 2) for *_, project_id in export_rows),
    )
