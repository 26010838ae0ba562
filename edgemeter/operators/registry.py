"""Transforms for the current domain registry file and its historical exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.model import REGISTRATION_FIELDS, LineClass
from edgemeter.operators.columns import split_fields
from edgemeter.operators.joins import join_lookup
from edgemeter.storage.scratch import materialize_as_parquet


def registrations(lines: DataFrame) -> DataFrame:
    """Parse registry lines that have all four fields. Duplicates are kept and billed separately."""
    return (
        _split_registry_lines(lines)
        .filter(F.col("is_complete"))
        .drop("line", "is_complete")
    )


def get_rejected_registry_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines that have too few fields, with a rejection `reason`."""
    incomplete = _split_registry_lines(lines).filter(~F.col("is_complete"))
    return incomplete.select(F.lit(LineClass.SHORT_ROW).alias("reason"), "line")


def classify_registry_lines(lines: DataFrame) -> DataFrame:
    """Validate each non-blank registry line and report the result in `finding`.

    The result is `short_row` if fields are missing, `ok` if the domain is registered once,
    `repeated` if all its registrations are exact duplicates, and `conflict` if they differ.
    """
    registration_counts = registrations(lines).groupBy(*REGISTRATION_FIELDS).count()
    domain_statuses = registration_counts.groupBy("domain").agg(
        F.when(F.count("*") > 1, "conflict")
        .when(F.sum("count") > 1, "repeated")
        .otherwise("ok")
        .alias("verdict")
    )
    finding = F.when(F.col("is_complete"), F.col("verdict")).otherwise(
        LineClass.SHORT_ROW
    )
    return join_lookup(
        _split_registry_lines(lines), domain_statuses, "domain", how="left"
    ).select(*REGISTRATION_FIELDS, finding.alias("finding"))


def build_export_calendar(exports: DataFrame) -> DataFrame:
    """Return one row per export with `exported_at`, a 1-based `export_no` and `next_exported_at`.

    The unpartitioned window runs in a single task, but processes only one row per export. The
    result is materialized so that joins get an accurate size estimate.
    """
    export_window = Window.orderBy("exported_at")
    return materialize_as_parquet(
        exports.select("exported_at")
        .distinct()
        .withColumns(
            {
                "export_no": F.row_number().over(export_window),
                "next_exported_at": F.lead("exported_at").over(export_window),
            }
        )
    )


def _split_registry_lines(lines: DataFrame) -> DataFrame:
    parsed = split_fields(lines.filter(F.col("line") != ""), REGISTRATION_FIELDS)
    is_complete = F.col("field_count") >= len(REGISTRATION_FIELDS)
    return parsed.withColumn("is_complete", is_complete).drop("field_count")
