"""Per-project export of the raw log lines that each project was billed for."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH
from edgemeter.operators.joins import join_lookup
from edgemeter.period import Period
from edgemeter.sinks.gzip_folders import replace_gzip_folders
from edgemeter.sinks.tables import write_table
from edgemeter.sinks.text import read_lines
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.location import Location
from edgemeter.storage.scratch import resolve_output_folder, materialize_as_parquet

_LOGS_DIR = "project-logs"
_INDEX_TABLE = "project-folders"


def write_project_logs(
    requests: DataFrame, registrations: DataFrame, output: Location
) -> None:
    """Write each request's `line` once for every project that has registered its domain.

    A project's gzip files are written to `project-logs/project=<name>/`, and the `project-folders`
    table maps each name to its `project_id`. A rerun overwrites both.
    """
    owners = registrations.withColumn("project", _safe_folder_name(F.col("project_id")))
    write_table(
        owners.select("project", "project_id").distinct(),
        output,
        _INDEX_TABLE,
        replace=True,
    )
    lines = join_lookup(
        requests, owners.select("domain", "project").distinct(), "domain"
    )
    replace_gzip_folders(lines, output / _LOGS_DIR, "project")


def read_project_logs(output: Location) -> DataFrame:
    """Return `project_id` and `line` for every exported log line."""
    index = output.spark.read.parquet((output / _INDEX_TABLE).path)
    lines = read_lines(output / _LOGS_DIR, index.schema["project"])
    # Only hashed ids need a lookup, so a large project count alone does not force a shuffle.
    hashed_ids = materialize_as_parquet(
        index.filter(F.col("project") != F.col("project_id"))
    )
    joined = join_lookup(lines, hashed_ids, "project", how="left")
    return joined.select(
        F.coalesce("project_id", "project").alias("project_id"), "line"
    )


def export_project_logs(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a period's log lines to one folder per project, and return them as written."""
    warehouse = Warehouse(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "project-logs")
    write_project_logs(
        warehouse.logged_requests(period), warehouse.registrations(), output
    )
    return read_project_logs(output)


def _safe_folder_name(project_id: Column) -> Column:
    """Return the id if it is a collision-free name on every file system, otherwise its hash."""
    is_portable = project_id.rlike(r"^[a-z0-9-]{1,100}\z")
    digest = F.concat(F.lit("sha256_"), F.sha2(project_id, 256))
    return F.when(is_portable, project_id).otherwise(digest)
