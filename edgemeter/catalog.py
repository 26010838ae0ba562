"""Registry of warehouse queries, keyed by name. Each takes (spark, data_dir, ...)."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from edgemeter.learning import forecast, regions, segments
from edgemeter.plans import (
    backfill,
    billing,
    ledger,
    log_archive,
    project_logs,
    rebill,
    registry_history,
    saved_runs,
    stages,
)
from edgemeter.reports import (
    accounts,
    deliveries,
    estimates,
    leakage,
    ledger_checks,
    ownership,
    peaks,
    rankings,
    repeats,
    traffic,
    trends,
)

_STAGES = (
    stages.drop_directives,
    stages.with_event_time,
    stages.filter_period,
    stages.parse_access_logs,
    stages.rejected_records,
    stages.with_domain,
    stages.assign_region,
    stages.to_usage_records,
    stages.usage_records,
    stages.usage_by_region,
    stages.bandwidth_by_region,
    stages.requests_by_region,
    stages.builtin_country_map_usage,
    stages.usage_profile,
    stages.merge_usage,
    stages.attach_registry,
    stages.idle_domains,
    stages.zero_fill_usage,
    stages.complete_usage,
    stages.unpivot_usage,
    stages.stamp_billing_period,
    stages.stable_event_ids,
    stages.with_event_ids,
    stages.write_billing_events,
)
_JOBS = (
    billing.write_usage_snapshot,
    backfill.backfill_daily_billing,
    rebill.rebill_late_files,
    saved_runs.merge_daily_snapshots,
    saved_runs.export_snapshot_events,
    saved_runs.format_billing_lines,
    project_logs.export_project_logs,
    log_archive.archive_billing_logs,
    registry_history.registry_history,
    ledger.upsert_billing_ledger,
)
_AUDITS = (
    deliveries.log_file_audit,
    deliveries.delivery_lag_by_edge,
    deliveries.edge_log_gaps,
    deliveries.audit_sample,
    repeats.duplicate_log_files,
    repeats.redelivered_usage,
    repeats.overlapping_log_files,
    leakage.reconcile_served_and_billed,
    leakage.unregistered_traffic,
    leakage.near_miss_domains,
    leakage.double_billed_domains,
    leakage.unmapped_countries,
    leakage.country_remap_impact,
    ownership.registry_changes,
    ownership.usage_by_owner_at_time,
    ownership.linked_projects,
    ledger_checks.ledger_missing_events,
    ledger_checks.ledger_period_coverage,
    ledger_checks.ledger_rerun_adjustments,
)
_REPORTS = (
    accounts.account_usage_rollup,
    accounts.usage_by_ssl_and_region,
    accounts.month_to_date_usage,
    trends.usage_spikes,
    trends.month_over_month_usage,
    trends.idle_streaks,
    peaks.burst_bandwidth_p95,
    peaks.peak_request_rate,
    rankings.top_domains_per_region,
    rankings.top_objects_per_domain,
    rankings.usage_concentration,
    traffic.usage_by_status,
    traffic.robot_usage,
    traffic.hotlinked_bandwidth,
)
_ESTIMATES = (
    estimates.approx_unique_clients,
    estimates.approx_response_quantiles,
    estimates.approx_heavy_clients,
    forecast.forecast_domain_usage,
    segments.cluster_domains_by_region,
    regions.infer_unmapped_region,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _STAGES + _JOBS + _AUDITS + _REPORTS + _ESTIMATES
}
