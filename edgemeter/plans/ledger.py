"""A ledger of charges in which events from a rerun replace the events they correct."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.defaults import LEDGER_OPENING
from edgemeter.functions.times import timestamp_literal
from edgemeter.model import CHARGE_FIELDS
from edgemeter.operators.events import is_complete_event
from edgemeter.sources.warehouse import TABLE_SCHEMAS, Warehouse
from edgemeter.storage.location import Location
from edgemeter.storage.scratch import resolve_output_folder
from edgemeter.storage.table import StoredTable

_SCHEMA = """
    project_id string, domain string, ssl_type string, start_date string, end_date string,
    metric string, region string, run_at timestamp_ntz, value bigint, event_id string,
    run_times array<timestamp_ntz>
"""
_PERIOD_BUCKETS = 256


class ChargeLedger:
    """Stores the latest run's event per charge, breaking ties by highest value, then event id.

    Each charge also tracks the runs that billed it, so merges are idempotent (even under a
    different merge id) and order-independent. Charges are bucketed by period, and a merge
    rewrites only the buckets of the affected periods.
    """

    def __init__(self, location: Location) -> None:
        self._charges = StoredTable(location / "charges", _SCHEMA)
        self._quarantine = StoredTable(
            location / "quarantine", TABLE_SCHEMAS["billing_ledger"]
        )

    def merge_runs(self, merge_id: str, events: DataFrame) -> None:
        """Upsert events from full or partial runs, quarantining events that contain nulls."""
        quarantined = self._quarantine.read()
        new_incomplete = (
            events.filter(~is_complete_event())
            .select(*quarantined.columns)
            .exceptAll(quarantined)
        )
        self._quarantine.append(merge_id, new_incomplete)
        candidates = events.filter(is_complete_event()).select(
            *CHARGE_FIELDS,
            "run_at",
            "value",
            "event_id",
            F.array("run_at").alias("run_times")
        )
        bucket = F.pmod(F.xxhash64("start_date", "end_date"), F.lit(_PERIOD_BUCKETS))
        self._charges.merge(merge_id, candidates, bucket, _deduplicate_charges)

    def charges(self) -> DataFrame:
        """Return one row per charge, with its latest event and the count of `runs` that billed it."""
        run_count = F.size("run_times").cast("bigint").alias("runs")
        return self._charges.read().select(
            *CHARGE_FIELDS, "run_at", "event_id", "value", run_count
        )

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()


def upsert_billing_ledger(
    spark: SparkSession,
    data_dir: str,
    opening: datetime = LEDGER_OPENING,
    output_dir: str | None = None,
) -> DataFrame:
    """Load runs before `opening` into a ledger, upsert the rest, and return the charges."""
    ledger = ChargeLedger(resolve_output_folder(spark, output_dir, "ledger"))
    events = Warehouse(spark, data_dir).table("billing_ledger")
    is_later = F.col("run_at") >= timestamp_literal(opening)
    # Derive the merge id from the batch contents so that a later call picks up newly added runs.
    checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)"))
    merge_id = F.concat_ws(
        "/", F.min("run_at"), F.max("run_at"), F.count("*"), checksum
    )
    batches = events.groupBy(is_later.alias("is_later")).agg(merge_id.alias("merge_id"))
    for batch in sorted(batches.collect()):
        ledger.merge_runs(batch.merge_id, events.filter(is_later == batch.is_later))
    return ledger.charges()


def _deduplicate_charges(candidates: DataFrame) -> DataFrame:
    return (
        candidates.withColumn("run_time", F.explode("run_times"))
        .groupBy(*CHARGE_FIELDS)
        .agg(
            F.max(F.struct("run_at", "value", "event_id")).alias("winner"),
            F.collect_set("run_time").alias("run_times"),
        )
        .select(*CHARGE_FIELDS, "winner.*", "run_times")
    )
