"""Tests for the invariants of usage profiles and snapshots."""

from edgemeter.defaults import BILLING_MONTH
from edgemeter.operators import usage
from edgemeter.period import Period
from edgemeter.sources.warehouse import Warehouse
from tests.support.results import to_multiset


def test_merged_profiles_of_disjoint_periods_match_full_period_profile(
    spark, awkward_dir
):
    warehouse = Warehouse(spark, awkward_dir)
    first_df = warehouse.profile(
        Period(BILLING_MONTH.start_date, "2024-03-10T02:29:59Z")
    )
    second_df = warehouse.profile(
        Period("2024-03-10T02:30:00Z", BILLING_MONTH.end_date)
    )
    merged_df = usage.merge_profiles(first_df, second_df)
    full_month_df = warehouse.profile(BILLING_MONTH)
    assert to_multiset(usage.flatten_profile(merged_df)) == to_multiset(
        usage.flatten_profile(full_month_df)
    )


def test_snapshot_equals_union_of_active_and_zero_filled_idle_registrations(
    spark, awkward_dir
):
    warehouse = Warehouse(spark, awkward_dir)
    registrations_df = warehouse.registrations()
    profile_df = warehouse.profile(BILLING_MONTH)
    active_df = usage.get_active_registrations(registrations_df, profile_df)
    idle_df = usage.with_zero_usage(
        usage.get_idle_registrations(registrations_df, profile_df)
    )
    union_df = active_df.unionByName(idle_df)
    snapshot_df = usage.to_snapshot(registrations_df, profile_df)
    assert to_multiset(usage.flatten_profile(union_df)) == to_multiset(
        usage.flatten_profile(snapshot_df)
    )
    assert snapshot_df.count() == registrations_df.count()
