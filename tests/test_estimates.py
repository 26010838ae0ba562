"""Check that sketch estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from edgemeter.reports import estimates
from edgemeter.settings import overridden
from tests.support.results import to_multiset, run_sql


def test_distinct_clients_are_within_tolerance_and_request_counts_are_exact(
    spark, data_dir
):
    reference = run_sql(
        data_dir, estimates.approx_unique_clients, "exact_unique_clients"
    )
    exact_counts = {row[:4]: row[4] for row in to_multiset(reference)}
    estimated_counts = {
        row[:4]: row[4]
        for row in to_multiset(estimates.approx_unique_clients(spark, data_dir))
    }
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05)


def test_client_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    requests = spark.range(600_000).selectExpr(
        "'a.example' AS domain",
        "string(id % 300000) AS client_ip",
        "make_timestamp_ntz(2024, 3, 4 + int(id / 200000), 0, 0, 0) AS ts",
    )
    sketches = estimates.summarize_clients(requests)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    client_counts = sorted(
        row.clients for row in estimates.estimate_clients(sketches).collect()
    )
    assert client_counts == pytest.approx([200_000] * 3 + [300_000] * 2, rel=0.03)


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    query = estimates.approx_response_quantiles
    reference = run_sql(data_dir, query, "sorted_response_measures").to_pylist()
    values_by_group = {
        (row["usage_date"], row["region"], row["measure"]): row["sorted"]
        for row in reference
    }
    rows = query(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(values_by_group)
    for row in rows:
        values = values_by_group[row[:3]]
        assert (row.value_count, row.max_value) == (len(values), values[-1])
        assert row.p50 <= row.p95 <= row.p99 <= row.max_value
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.002) * len(values)


def test_quantiles_stay_accurate_when_many_sketches_are_merged(spark):
    requests = spark.range(1_000_000, numPartitions=40).selectExpr(
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' AS ts",
        "'EMEA' AS region",
        "id AS bytes",
        "double(id * 7919 % 1000000) AS time_taken",
    )
    for row in estimates.estimate_quantiles(requests).collect():
        assert (row.p50, row.p95, row.p99) == pytest.approx(
            (500_000, 950_000, 990_000), abs=2_000
        )


def assert_heavy_clients(
    rows, exact_counts: dict[str, int], total_requests: int
) -> None:
    reported_clients = {row.client_ip for row in rows}
    assert {
        client
        for client, count in exact_counts.items()
        if count >= 0.002 * total_requests
    } <= reported_clients
    assert len(reported_clients) == len(rows) > 0
    for row in rows:
        assert row.total_requests == total_requests
        assert exact_counts[row.client_ip] >= 0.001 * total_requests
        assert (
            abs(row.estimated_requests - exact_counts[row.client_ip])
            <= 0.001 * total_requests
        )


def test_heavy_hitters_are_detected(spark, data_dir):
    reference = run_sql(data_dir, estimates.approx_heavy_clients, "requests_per_client")
    exact_counts = dict(to_multiset(reference).keys())
    rows = estimates.approx_heavy_clients(spark, data_dir).collect()
    assert_heavy_clients(rows, exact_counts, sum(exact_counts.values()))


@pytest.mark.parametrize("partitions", [2, 300])
def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, partitions
):
    requests = spark.range(1_000_000, numPartitions=partitions).selectExpr(
        """CASE WHEN id % 500 = 0 THEN 'spread' WHEN id < 2005 THEN 'early'
                WHEN id % 3 = 0 THEN 'hot' WHEN id > 998501 THEN 'light'
                ELSE string(id) END AS client_ip"""
    )
    exact_counts = dict(
        requests.groupBy("client_ip").count().filter("count > 1").collect()
    )
    assert (exact_counts["spread"], exact_counts["early"], exact_counts["light"]) == (
        2000,
        2000,
        997,
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_heavy_clients(
            estimates.estimate_heavy_clients(requests).collect(),
            exact_counts,
            1_000_000,
        )
