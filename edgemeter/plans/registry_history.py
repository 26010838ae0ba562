"""Registry history (SCD Type 2) that tracks the validity intervals of each registration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.functions.times import timestamp_literal
from edgemeter.model import REGISTRATION_FIELDS
from edgemeter.operators.joins import join_lookup
from edgemeter.operators.registry import build_export_calendar
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.location import Location
from edgemeter.storage.scratch import resolve_output_folder
from edgemeter.storage.table import StoredTable

_SCHEMA = """
    domain string, account_ref string, ssl_type string, project_id string,
    valid_from timestamp_ntz, valid_to timestamp_ntz
"""
_OPEN_PARTITION = "open"


class RegistryHistory:
    """Stores one row per registration and interval of consecutive exports that contain it.

    `valid_from` is the interval's first export. `valid_to` is the next export without the
    registration, or null while the interval is open. Closed rows are immutable, so a merge reads
    and rewrites only the open rows.
    """

    def __init__(self, location: Location) -> None:
        self._table = StoredTable(location, _SCHEMA)

    def merge_exports(self, exports: DataFrame) -> None:
        """Merge exports newer than the last merged export, ignoring the rest."""
        export_rows = exports.select(
            *REGISTRATION_FIELDS,
            "exported_at",
            F.col("exported_at").alias("valid_from"),
        )
        applied_ids = self._table.applied_changes()
        if applied_ids:
            last_merged = timestamp_literal(datetime.fromisoformat(applied_ids[-1]))
            # Open rows represent the last merged export and keep their original `valid_from`.
            open_rows = self._table.read([_OPEN_PARTITION]).drop("valid_to")
            export_rows = export_rows.filter(
                F.col("exported_at") > last_merged
            ).unionByName(open_rows.withColumn("exported_at", last_merged))
        latest_ts = _get_latest_export_time(export_rows)
        if latest_ts is None or latest_ts.isoformat() in applied_ids:
            return
        partition = F.when(F.col("valid_to").isNull(), _OPEN_PARTITION).otherwise(
            f"closed-{len(applied_ids)}"
        )
        self._table.replace(
            latest_ts.isoformat(),
            _build_validity_intervals(export_rows),
            partition,
            emptying=[_OPEN_PARTITION],
        )

    def read(self) -> DataFrame:
        return self._table.read()


def registry_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the history from earlier exports, merge the latest one, and return the result."""
    history = RegistryHistory(
        resolve_output_folder(spark, output_dir, "registry-history") / "history"
    )
    exports = Warehouse(spark, data_dir).table("registry_exports")
    latest_ts = _get_latest_export_time(exports)
    if latest_ts is not None:
        history.merge_exports(
            exports.filter(F.col("exported_at") < timestamp_literal(latest_ts))
        )
        history.merge_exports(
            exports.filter(F.col("exported_at") == timestamp_literal(latest_ts))
        )
    return history.read()


def _get_latest_export_time(exports: DataFrame) -> datetime | None:
    return exports.agg(F.max("exported_at")).first()[0]


def _build_validity_intervals(export_rows: DataFrame) -> DataFrame:
    """Collapse each entry's consecutive exports into validity intervals (gaps and islands).

    Entries are first deduplicated to at most one row per export.
    """
    entries = export_rows.filter(F.col("domain").isNotNull()).distinct()
    entry_window = Window.partitionBy(*REGISTRATION_FIELDS).orderBy("export_no")
    return (
        join_lookup(entries, build_export_calendar(export_rows), "exported_at")
        .withColumn("run", F.col("export_no") - F.row_number().over(entry_window))
        .groupBy(*REGISTRATION_FIELDS, "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("next_exported_at", "export_no").alias("valid_to"),
        )
        .drop("run")
    )
