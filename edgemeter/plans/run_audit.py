"""Reconciliation of a completed run, tracing incorrect charges to the stage that caused them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.errors import IncompleteOutputError
from edgemeter.operators.events import unpivot_snapshot
from edgemeter.period import Period
from edgemeter.plans.inputs import BillingInput
from edgemeter.sinks.events import read_event_files
from edgemeter.sinks.run_folder import RunFolder
from edgemeter.sinks.tables import write_table
from edgemeter.storage.location import Location

_CHARGE_KEYS = ("project_id", "domain", "ssl_type", "metric", "region")
_AUDIT_VALUE_COLUMNS = (
    "logged_value",
    "snapshot_value",
    "billed_value",
    "expected_events",
    "found_events",
)


def audit_run(
    spark: SparkSession,
    input_dir: str,
    run_dir: str,
    period: Period,
    report_dir: str,
    builtin_countries: bool = False,
) -> DataFrame:
    """Recompute usage from a run's input, and reconcile it with the snapshot and event files.

    `input_dir` and `run_dir` are not modified. The result of `find_discrepancies` is written to the
    `findings` table in `report_dir` and returned.
    """
    folder = RunFolder(Location(spark, run_dir))
    saved_snapshot = folder.snapshot(period)
    if saved_snapshot is None:
        raise IncompleteOutputError(f"{run_dir} holds no finished snapshot")
    source = BillingInput.from_folder(Location(spark, input_dir), builtin_countries)
    recomputed = source.snapshot(source.tally(period))
    findings = find_discrepancies(
        recomputed, saved_snapshot.read(), read_event_files(folder.root)
    )
    return write_table(findings, Location(spark, report_dir), "findings")


def find_discrepancies(
    recomputed: DataFrame, snapshot: DataFrame, events: DataFrame
) -> DataFrame:
    """Return charges that differ between the recomputed snapshot, the saved one and the events.

    `fault` is `snapshot` if the saved snapshot differs from the logs, `events` if the events differ
    from the saved snapshot or have the wrong count, and `both` if both checks fail.
    """
    value, one = F.col("value"), F.lit(1)
    stages = (
        (unpivot_snapshot(recomputed), {"logged_value": value, "expected_events": one}),
        (unpivot_snapshot(snapshot), {"snapshot_value": value}),
        (events, {"billed_value": value, "found_events": one}),
    )
    stage_dfs = (
        df.withColumns(cols).select(*_CHARGE_KEYS, *cols) for df, cols in stages
    )
    snapshot_mismatch = F.col("snapshot_value") != F.col("logged_value")
    events_mismatch = F.col("billed_value") != F.col("snapshot_value")
    events_mismatch |= F.col("found_events") != F.col("expected_events")
    fault = (
        F.when(~events_mismatch, "snapshot")
        .when(~snapshot_mismatch, "events")
        .otherwise("both")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stage_dfs)
        .groupBy(*_CHARGE_KEYS)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in _AUDIT_VALUE_COLUMNS
            )
        )
        .filter(snapshot_mismatch | events_mismatch)
        .withColumn("fault", fault)
    )
