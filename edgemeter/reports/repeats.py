"""Audits of duplicate log deliveries, whose lines would be billed once per delivery."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.defaults import BILLING_MONTH
from edgemeter.operators import logs
from edgemeter.operators.joins import join_lookup
from edgemeter.operators.ranking import with_row_number
from edgemeter.operators.usage import sum_where
from edgemeter.period import Period
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.scratch import checkpoint_eagerly, materialize_as_parquet


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same lines in the same order as an earlier file, ignoring directives.

    A first pass computes an order-independent checksum per file, which avoids shuffling lines.
    Only files with matching checksums are sorted, parsed and compared by SHA-256. Both
    fingerprints are sums over lines, so no file has to fit in one task.
    """
    content = logs.drop_directives(lines).select("file_name", "line_no", "line")
    candidate_files = materialize_as_parquet(_find_duplicate_file_candidates(lines))
    candidate_lines = materialize_as_parquet(
        join_lookup(content, candidate_files, "file_name")
    )
    numbered_lines = with_row_number(
        candidate_lines, "position", ["file_name"], ["line_no"]
    )
    file_summaries = checkpoint_eagerly(
        logs.classify_lines(numbered_lines)
        .groupBy("file_name", "arrived_at")
        .agg(
            _digest_sum(F.concat_ws(":", "position", "line")).alias("fingerprint"),
            F.count("*").alias("line_count"),
            F.count_if(logs.is_request()).alias("request_count"),
            sum_where(logs.is_request(), "bytes").alias("bytes_out"),
        )
    )
    originals = file_summaries.groupBy("fingerprint").agg(
        F.min_by("file_name", F.struct("arrived_at", "file_name")).alias(
            "original_file"
        )
    )
    return (
        join_lookup(file_summaries, originals, "fingerprint")
        .filter(F.col("file_name") != F.col("original_file"))
        .select(
            "file_name", "original_file", "line_count", "request_count", "bytes_out"
        )
    )


def duplicate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log files that were redelivered under another name and would be billed twice."""
    return find_duplicate_files(Warehouse(spark, data_dir).log_lines())


def measure_redelivery(requests: DataFrame) -> DataFrame:
    """Compute each domain's excess usage from lines duplicated across files.

    Identical lines within a file are separate requests, so a line's true count is its maximum
    number of occurrences in any single file.
    """
    line_keys = ("domain", "bytes", "digest")
    return (
        requests.withColumn("digest", _line_digest())
        .groupBy(*line_keys, "file_name")
        .count()
        .groupBy(*line_keys)
        .agg(
            F.sum("count").alias("seen"),
            (F.sum("count") - F.max("count")).alias("excess"),
        )
        .groupBy("domain")
        .agg(
            F.sum("seen").alias("request_count"),
            F.sum(F.col("seen") * F.col("bytes")).alias("bytes_out"),
            F.sum("excess").alias("excess_requests"),
            F.sum(F.col("excess") * F.col("bytes")).alias("excess_bytes"),
        )
        .filter(F.col("excess_requests") > 0)
    )


def redelivered_usage(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Report the usage overbilled per domain because log lines were delivered more than once."""
    return measure_redelivery(Warehouse(spark, data_dir).logged_requests(period))


def find_file_overlaps(requests: DataFrame) -> DataFrame:
    """Aggregate the requests in each file that an `earlier_file` already delivered.

    Each line is attributed to the first file that delivered it, which avoids pairwise file
    comparisons. Its duplicate count is capped at its maximum number of occurrences in any single
    earlier file. The window runs over one row per file containing the line.
    """
    line_counts = requests.groupBy(
        _line_digest().alias("digest"), "bytes", "file_name"
    ).agg(F.min("delivered_at").alias("arrived_at"), F.count("*").alias("times"))
    arrival_window = Window.partitionBy("digest").orderBy("arrived_at", "file_name")
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    duplicate_count = F.least("times", "earlier_times")
    return (
        line_counts.withColumns(
            {
                "earlier_file": F.first("file_name").over(preceding_window),
                "earlier_times": F.max("times").over(preceding_window),
            }
        )
        .filter(F.col("earlier_file").isNotNull())
        .groupBy("file_name", "earlier_file")
        .agg(
            F.sum(duplicate_count).alias("repeated_requests"),
            F.sum(duplicate_count * F.col("bytes")).alias("repeated_bytes"),
        )
    )


def overlapping_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log files that duplicate part of another, such as a truncated copy or resent tail."""
    return find_file_overlaps(
        logs.filter_requests(Warehouse(spark, data_dir).classified_lines())
    )


def _line_digest() -> Column:
    """Return the binary SHA-256 digest of `line`, used in its place to reduce shuffle size."""
    return F.unhex(F.sha2("line", 256))


def _find_duplicate_file_candidates(lines: DataFrame) -> DataFrame:
    """Return `file_name` and `arrived_at` for files that share an order-independent checksum."""
    line_hash = F.when(~logs.is_directive(), F.xxhash64("line").cast("decimal(20)"))
    file_checksums = checkpoint_eagerly(
        lines.groupBy("file_name").agg(
            F.sum(line_hash).alias("checksum"),
            F.min("delivered_at").alias("arrived_at"),
        )
    )
    duplicate_checksums = (
        file_checksums.groupBy("checksum").count().filter(F.col("count") > 1)
    )
    return join_lookup(
        file_checksums, duplicate_checksums, "checksum", how="left_semi"
    ).drop("checksum")


def _digest_sum(text: Column) -> Column:
    """Sum the SHA-256 digests of `text` over a group, as four separate 60-bit chunks."""
    digest = F.sha2(text, 256)
    chunks = (
        F.conv(F.substring(digest, start, 15), 16, 10) for start in (1, 16, 31, 46)
    )
    return F.array(*(F.sum(chunk.cast("decimal(20)")) for chunk in chunks))
