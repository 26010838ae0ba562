"""Tests for event IDs and control totals."""

from edgemeter.defaults import BILLING_DAY, BILLING_MONTH
from edgemeter.operators.events import summarize_events, to_billing_events
from edgemeter.period import Period
from edgemeter.plans.stages import stable_event_ids, with_event_ids
from edgemeter.sources.warehouse import Warehouse
from tests.support.inputs import REGISTRY, make_df, make_numbered_rows, write_warehouse
from tests.support.results import assert_distinct_uuids, assert_rows, to_multiset


def test_stable_ids_are_unique_for_duplicate_registrations(spark, data_dir):
    assert_distinct_uuids(stable_event_ids(spark, data_dir))


def test_stable_ids_depend_only_on_registration_and_period(spark, tmp_path):
    def generate_ids(dir_name, registry, period):
        folder = write_warehouse(
            tmp_path / dir_name, registry_lines=make_numbered_rows(registry)
        )
        return set(to_multiset(stable_event_ids(spark, folder, period).drop("line_no")))

    registry = [*REGISTRY, REGISTRY[0]]
    original_ids = generate_ids("original", registry, BILLING_MONTH)
    unpadded_period = Period("2024-3-1T0:0:0Z", BILLING_MONTH.end_date)
    assert original_ids < generate_ids(
        "reordered", ["new.example\t9\tnull\tp", *registry[::-1]], unpadded_period
    )
    assert not original_ids & generate_ids("other-period", registry, BILLING_DAY)


def test_stable_ids_match_between_snapshot_and_registry(spark, awkward_dir):
    snapshot = Warehouse(spark, awkward_dir).snapshot(BILLING_MONTH).drop("line_no")
    events = to_billing_events(snapshot, BILLING_MONTH, stable_ids=True)
    assert to_multiset(events) == to_multiset(with_event_ids(spark, awkward_dir))


def test_summary_reveals_duplicate_ids(spark):
    schema = "project_id string, metric string, event_id string, resource_id string, value bigint"
    rows = [("p", "bandwidthOut", "1", "2", 50), ("p", "requestCount", "2", "3", 4)]
    assert_rows(summarize_events(make_df(spark, schema, *rows)), ("p", 2, 3, 50, 4))
