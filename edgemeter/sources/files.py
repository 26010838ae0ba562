"""Readers for the inputs of a billing run: gzip logs, the domain registry and the country map.

All are read as plain text and split by the operators. A CSV reader would strip the quotes that
are part of the country codes and convert empty fields to null.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import settings
from edgemeter.errors import InvalidArgumentError
from edgemeter.operators.countries import country_map, get_rejected_country_lines
from edgemeter.operators.registry import classify_registry_lines
from edgemeter.storage.location import Location

REGISTRY_FILE = "domains_map.tsv"
COUNTRY_FILE = "country_map.tsv"


def list_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """List the `file_name` of each non-empty log file in a folder without opening it."""
    return _read_log_files(Location(spark, log_dir), "binaryFile").select(_file_name())


def read_log_lines(
    spark: SparkSession, log_dir: str, file_names: list[str] | None = None
) -> DataFrame:
    """Read the log files in a folder as `file_name` and `line` columns.

    Non-log files and files pruned by a filter on `file_name` are never opened. If `file_names` is
    given, only those files are read and the folder is not listed.
    """
    text_df = _read_log_files(Location(spark, log_dir), "text", file_names)
    for path in text_df.inputFiles():
        if ":" in path.rpartition("/")[2]:
            raise InvalidArgumentError(
                f"rename {path}: a name with a colon cannot be opened"
            )
    return text_df.select(_file_name(), F.col("value").alias("line"))


def exclude_listed_files(df: DataFrame, skip_list: str | None) -> DataFrame:
    """Filter out the files named in the text file `skip_list`, such as corrupt archives.

    Uses a filter because an anti join would open the files before dropping their lines. Collecting
    the names is safe: they are a subset of the file listing that Spark already holds in memory.
    """
    if skip_list is None:
        return df
    excluded_names = [
        row.value for row in df.sparkSession.read.text(skip_list).collect()
    ]
    return df.filter(~F.col("file_name").isin(excluded_names))


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of a file, with a `position` sort key for file order across splits."""
    position = F.struct(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(
        position.alias("position"), F.col("value").alias("line")
    )


def read_country_map(
    spark: SparkSession, path: str, report_dir: str | None = None
) -> DataFrame:
    """Load a country map file: `country`, the `region` of its last mapping, and its `mappings`.

    Blank lines are skipped. Lines with missing fields or unknown regions are also skipped, and
    written to `rejected-country-lines` under `report_dir` if one is given.
    """
    lines = read_ordered_lines(spark, path)
    if report_dir is not None:
        report = Location(spark, report_dir) / "rejected-country-lines"
        get_rejected_country_lines(lines).write.parquet(report.path)
    return country_map(lines, file_order="position").select(
        "country", "region", "mappings"
    )


def read_domain_registry(spark: SparkSession, path: str) -> DataFrame:
    """Load a registry file, flagging lines with missing fields and duplicate domains."""
    return classify_registry_lines(read_ordered_lines(spark, path))


def _escape_glob(name: str) -> str:
    """Escape glob metacharacters so that `name` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def _read_log_files(
    folder: Location, file_format: str, file_names: list[str] | None = None
) -> DataFrame:
    spark = folder.spark
    glob = f"{_escape_glob(settings.log_file_prefix(spark))}*{settings.LOG_FILE_SUFFIX}"
    # Regardless of the cluster default, a corrupt file must fail the read, not be partly counted.
    reader = spark.read.format(file_format).options(
        pathGlobFilter=glob, ignoreCorruptFiles=False
    )
    if file_names is not None:
        with settings.overridden(spark, settings.listing_settings(spark)):
            return reader.load(
                [(folder / _escape_glob(name)).path for name in file_names]
            )
    if not (folder.exists() and folder.has_subfolders()):
        return reader.load(folder.path)
    # Partition discovery would treat a subfolder such as `month=2` as a partition and read nothing
    # else. Loading the files by glob avoids that, at the cost of one lookup per file.
    glob_location = folder / glob
    with settings.overridden(spark, settings.listing_settings(spark)):
        return reader.load(
            [glob_location.path] if glob_location.matches_anything() else []
        )


def _file_name() -> Column:
    """Decode the percent-encoded file name from Spark's metadata, preserving literal plus signs."""
    encoded = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")
