"""Check that the registry history and charge ledger do not depend on how input is batched."""

from pyspark.sql import functions as F

from edgemeter.plans.ledger import ChargeLedger, upsert_billing_ledger
from edgemeter.plans.registry_history import RegistryHistory, registry_history
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.location import Location
from tests.support.results import assert_same_table, file_contents, run_sql


def test_merge_exports_handles_overlapping_batches(spark, awkward_dir, tmp_path):
    exports = Warehouse(spark, awkward_dir).table("registry_exports")
    history = RegistryHistory(Location(spark, tmp_path))
    # The March 11 export contains no domains, so it closes every open history row.
    for cutoff_date in ("2024-03-09", "2024-03-11", "2024-04-30"):
        history.merge_exports(exports.filter(F.to_date("exported_at") <= cutoff_date))
    files_before = file_contents(tmp_path)
    history.merge_exports(exports)
    assert file_contents(tmp_path) == files_before
    assert_same_table(history.read(), run_sql(awkward_dir, registry_history))


def test_merge_runs_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    events = Warehouse(spark, awkward_dir).table("billing_ledger")
    ledger = ChargeLedger(Location(spark, tmp_path))
    ledger.merge_runs("newest", events.filter(F.year("run_at") == 2024))
    ledger.merge_runs("older", events.filter(F.year("run_at") == 2023))
    ledger.merge_runs("all again", events)
    assert_same_table(ledger.charges(), run_sql(awkward_dir, upsert_billing_ledger))
    truncated_events = run_sql(awkward_dir, upsert_billing_ledger, "events_cut_short")
    assert_same_table(ledger.quarantine(), truncated_events)
