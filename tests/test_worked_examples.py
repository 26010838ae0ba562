"""Test audit reports against small warehouses with hand-calculated expected results."""

from datetime import datetime

import pytest

from edgemeter.model import METRICS, REGIONS
from edgemeter.plans.ledger import ChargeLedger, upsert_billing_ledger
from edgemeter.reports import accounts, leakage, ledger_checks, ownership, traffic
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.location import Location
from tests.support import inputs
from tests.support.inputs import (
    COUNTRIES,
    REGISTRY,
    make_feed_record,
    make_log_line,
    make_numbered_rows,
    uri,
)
from tests.support.results import assert_rows

NOON = "2024-03-10 12:00:00"


@pytest.fixture
def warehouse(tmp_path_factory):
    def create_warehouse(registry=REGISTRY, logs=(), **tables) -> str:
        return inputs.write_warehouse(
            tmp_path_factory.mktemp("warehouse"),
            registry_lines=make_numbered_rows(registry),
            country_lines=make_numbered_rows(COUNTRIES),
            log_lines=make_numbered_rows(
                logs, file_name="cdnedge.gz", delivered_at=march_timestamp(31)
            ),
            **tables,
        )

    return create_warehouse


def march_timestamp(day: int, second: int = 0) -> datetime:
    return datetime(2024, 3, day, 0, 0, second)


def make_event(
    run_day: int, value=0, start=march_timestamp(1), end=march_timestamp(2), **overrides
) -> dict:
    period_fields = {
        "start_date": f"{start.isoformat()}Z",
        "end_date": f"{end.isoformat()}Z",
    }
    account_fields = {
        "project_id": "p",
        "domain": "d",
        "ssl_type": "s",
        "offer_model": "CDN",
    }
    event_fields = {
        "metric": METRICS[0],
        "region": "EMEA",
        "event_id": "e",
        "resource_id": "r",
    }
    return (
        {"run_at": march_timestamp(run_day), "value": value}
        | period_fields
        | account_fields
        | event_fields
        | overrides
    )


def make_export_entry(export_day: int, domain, project_id, ssl_type="s") -> dict:
    entry = {
        "domain": domain,
        "project_id": project_id,
        "ssl_type": ssl_type,
        "account_ref": None,
    }
    return {"exported_at": march_timestamp(export_day)} | entry


def test_periods_that_share_a_second_overlap(spark, warehouse):
    expected_periods = [
        (march_timestamp(1), march_timestamp(2), "first", 0),
        (march_timestamp(2), march_timestamp(5), "overlap", 1),
        (march_timestamp(3), march_timestamp(3, 9), "overlap", 10),
        (march_timestamp(5, 1), march_timestamp(6), "adjoining", 0),
        (march_timestamp(6, 5), march_timestamp(7), "gap", 4),
        (march_timestamp(6, 2), march_timestamp(1), "reversed", 0),
    ]
    events = [
        make_event(run_day, 0, start, end)
        for start, end, *_ in expected_periods
        for run_day in (8, 9)
    ]
    events += [
        make_event(8, None, march_timestamp(20), march_timestamp(21)),
        make_event(8, start_date="2024-3-1T0:0:0Z"),
    ]
    coverage_df = ledger_checks.ledger_period_coverage(
        spark, warehouse(billing_ledger=events)
    )
    assert_rows(coverage_df, *(("p", "d", *period) for period in expected_periods))


def test_duplicate_and_invalid_rows_do_not_mask_missing_events(spark, warehouse):
    events = [
        make_event(8, metric=metric, region=region)
        for metric in METRICS
        for region in REGIONS
    ]
    events[:2] = [
        events[2],
        events[0] | {"value": None},
        events[1] | {"region": "Mars"},
    ]
    assert_rows(
        ledger_checks.ledger_missing_events(spark, warehouse(billing_ledger=events)),
        *(
            (march_timestamp(8), "p", "d", METRICS[0], region, 2)
            for region in REGIONS[:2]
        ),
    )


def test_partial_run_plus_rerun_adjustments_equals_ledger_total(spark, warehouse):
    events = [
        make_event(8, 10),
        make_event(9, 12),
        make_event(9, 100, region="APAC"),
        make_event(10, 7),
        make_event(11, 7),
    ]
    warehouse_dir = warehouse(billing_ledger=events)
    adjustments_df = ledger_checks.ledger_rerun_adjustments(spark, warehouse_dir)
    adjustments_df = adjustments_df.select("run_at", "changed_events", "adjustment")
    assert_rows(
        adjustments_df, (march_timestamp(9), 2, 102), (march_timestamp(10), 1, -5)
    )
    assert_rows(
        upsert_billing_ledger(spark, warehouse_dir).groupBy().sum("value"),
        (10 + 102 - 5,),
    )


def test_ledger_upserts_equal_sized_batches_of_one_run_idempotently(
    spark, warehouse, tmp_path
):
    for region in ("EMEA", "APAC", "APAC"):
        warehouse_dir = warehouse(
            billing_ledger=[make_event(8, value, region=region) for value in (1, None)]
        )
        charges_df = upsert_billing_ledger(
            spark, warehouse_dir, output_dir=str(tmp_path)
        )
    ledger = ChargeLedger(Location(spark, tmp_path))
    ledger.merge_runs(
        "once more", Warehouse(spark, warehouse_dir).table("billing_ledger")
    )
    for df in (charges_df, ledger.quarantine()):
        assert_rows(df.select("region"), ("EMEA",), ("APAC",))


def test_registry_changes_are_classified_by_type(spark, warehouse):
    exports = [
        make_export_entry(1, domain, "p")
        for domain in ("same", "same", "gone", "moved", "edited")
    ]
    exports += [
        make_export_entry(2, domain, "p") for domain in ("same", "new", "moved", None)
    ]
    exports += [
        make_export_entry(2, "moved", None),
        make_export_entry(2, "edited", "p", None),
    ]
    assert_rows(
        ownership.registry_changes(spark, warehouse(registry_exports=exports)),
        *[
            (march_timestamp(2), "gone", "removed", 1, 0),
            (march_timestamp(2), "new", "added", 0, 1),
        ],
        *[
            (march_timestamp(2), "moved", "moved", 1, 2),
            (march_timestamp(2), "edited", "edited", 1, 1),
        ],
    )


def test_registry_export_effective_time_is_inclusive(spark, warehouse):
    exports = [
        make_export_entry(5, "a.example", project_id) for project_id in "ppq"
    ] + [make_export_entry(9, "other", "p")]
    timestamps_by_size = {
        1: "2024-03-04 23:59:59",
        2: "2024-03-05 00:00:00",
        4: "2024-03-09 00:00:00",
    }
    feed = [
        make_feed_record(size, timestamp, size)
        for size, timestamp in timestamps_by_size.items()
    ]
    warehouse_dir = warehouse(registry_exports=exports, access_log=feed)
    usage_df = ownership.usage_by_owner_at_time(spark, warehouse_dir).drop(
        "domain", "region"
    )
    assert_rows(usage_df, (None, 5, 2), ("p", 2, 1), ("q", 2, 1))


def test_double_registration_in_reconciliation_and_rollup(spark, warehouse):
    logs = [
        make_log_line("2024-03-31 23:59:59", 1),
        make_log_line("2024-04-01 00:00:00", 2),
    ]
    logs += [
        make_log_line(size=10, domain="twice.example"),
        make_log_line(size=100, domain="unknown"),
    ]
    warehouse_dir = warehouse(logs=[*logs, make_log_line(size="-")])
    assert_rows(
        leakage.reconcile_served_and_billed(spark, warehouse_dir)
        .filter("served != 0")
        .drop("region"),
        *[("bandwidthOut", 111, 100, 10, 21), ("requestCount", 3, 1, 1, 3)],
    )
    rollup_df = accounts.account_usage_rollup(spark, warehouse_dir)
    assert_rows(
        rollup_df.filter("level IN ('total', 'project')").drop("level", "domain"),
        *[(None, None, 4, 1, 21, 3), ("1", "p-a", 1, 0, 1, 1), ("4", "", 1, 1, 0, 0)],
        *[("2", "p-1", 1, 0, 10, 1), ("3", "p-2", 1, 0, 10, 1)],
    )


def test_near_miss_domains_normalize_only_ascii_case_and_one_www_prefix(
    spark, warehouse
):
    registry = [
        f"{domain}\t1\ts\tp"
        for domain in ("a.example", "a.example", "www.a.example", "é")
    ]
    domains = (
        "WWW.A.example.",
        "WWW.A.example.",
        "a.example",
        "www.www.a.example",
        "É",
    )
    warehouse_dir = warehouse(
        registry, [make_log_line(size=5, domain=domain) for domain in domains]
    )
    assert_rows(
        leakage.near_miss_domains(spark, warehouse_dir),
        *(
            ("WWW.A.example.", domain, 2, 10, 2)
            for domain in ("a.example", "www.a.example")
        ),
    )


def test_robot_classification_applies_across_domains_but_not_across_months(
    spark, warehouse
):
    feed = [
        make_feed_record(1, NOON, 1, user_agent='"SomeBOT"', uri=uri("b.example")),
        make_feed_record(2, NOON, 2),
        make_feed_record(3, NOON, 4, client_ip=None, user_agent="fetch"),
        make_feed_record(4, NOON, 8, client_ip=None),
        make_feed_record(5, NOON, 16, client_ip="::1"),
        make_feed_record(
            6, "2024-04-01 00:00:00", 32, client_ip="::1", user_agent="bot"
        ),
    ]
    usage_df = traffic.robot_usage(spark, warehouse(access_log=feed))
    assert_rows(usage_df, ("a.example", 4, 30, 2, 6, 1), ("b.example", 1, 1, 1, 1, 1))


def test_only_external_http_referers_count_as_hotlinks(spark, warehouse):
    ignored_referers = (
        '"http://WWW.a.example/x"',
        "ftp://b.example/",
        "http:///",
        '"-"',
        None,
    )
    referers = (
        *ignored_referers,
        '"HTTPS://www.B.example:8/"',
        "http://www.b.example?x",
    )
    feed = [make_feed_record(1, NOON, 5, referer=referer) for referer in referers]
    hotlinks_df = traffic.hotlinked_bandwidth(spark, warehouse(access_log=feed))
    assert_rows(hotlinks_df, ("a.example", "www.b.example", 2, 10, 1))
