"""Parse and classify raw log lines and live feed records into requests and usage records.

All transforms are row-wise and support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import settings
from edgemeter.functions import fields
from edgemeter.model import INVALID_DOMAIN, LOG_FIELDS, LineClass
from edgemeter.operators.columns import split_fields, with_column_once
from edgemeter.period import Period


def is_log_file(spark: SparkSession) -> Column:
    """Return whether `file_name` has the log prefix and suffix. Other files are never metered."""
    file_name = F.col("file_name")
    prefix = settings.log_file_prefix(spark)
    return file_name.startswith(prefix) & file_name.endswith(settings.LOG_FILE_SUFFIX)


def filter_log_files(lines: DataFrame) -> DataFrame:
    """Keep only lines that come from log files."""
    return lines.filter(is_log_file(lines.sparkSession))


def is_directive() -> Column:
    """Return whether `line` is a directive, i.e. a metadata line starting with `#`."""
    return F.col("line").startswith("#")


def drop_directives(lines: DataFrame) -> DataFrame:
    """Drop directive lines, regardless of their position in the file."""
    return lines.filter(~is_directive())


def with_event_time(lines: DataFrame) -> DataFrame:
    """Add the event timestamp `ts`, which is null if the line has no valid timestamp."""
    return with_column_once(lines, "ts", fields.parse_log_time(F.col("line")))


def with_domain(df: DataFrame, pattern: str | None = None) -> DataFrame:
    """Add `domain`, the customer domain extracted from `uri`, or null if there is none.

    Uses the first capture group of `pattern` if given, otherwise the text before the host suffix.
    """
    if pattern is None:
        domain = fields.extract_uri_domain(
            F.col("uri"), settings.host_suffix(df.sparkSession)
        )
    else:
        domain = F.regexp_extract("uri", pattern, 1)
    extracted = with_column_once(df, "domain", domain)
    return extracted.withColumn("domain", F.nullif("domain", F.lit("")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `ts`, `field_count` and the typed log fields. Malformed values become null.

    The timestamp is parsed first so that a filter on `ts` can drop lines before they are split.
    """
    parsed = split_fields(with_event_time(lines), LOG_FIELDS).drop("date", "time")
    return with_column_once(
        parsed, "bytes", fields.parse_integer(F.col("bytes"))
    ).withColumns(
        {
            "status": fields.parse_integer(F.col("status"), "int"),
            "time_taken": fields.parse_unsigned_decimal(F.col("time_taken")),
        }
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add `domain` and `line_class`, using the first matching class."""
    line_class = (
        F.when(F.col("line") == "", LineClass.BLANK)
        .when(is_directive(), LineClass.DIRECTIVE)
        .when(F.col("ts").isNull(), LineClass.BAD_TIMESTAMP)
        .when(F.col("field_count") < len(LOG_FIELDS), LineClass.SHORT_ROW)
        .otherwise(_classify_complete_row())
    )
    return with_domain(parse_lines(lines)).withColumn("line_class", line_class)


def classify_feed(records: DataFrame) -> DataFrame:
    """Add `domain` and `line_class` to live feed records, which are already typed."""
    ts_is_null = F.col("ts").isNull()
    line_class = F.when(ts_is_null, LineClass.BAD_TIMESTAMP).otherwise(
        _classify_complete_row()
    )
    return with_domain(records).withColumn("line_class", line_class)


def is_request() -> Column:
    """Return whether a classified row is a well-formed request, regardless of method or status."""
    return F.col("line_class") == LineClass.REQUEST


def filter_requests(classified: DataFrame) -> DataFrame:
    """Keep only well-formed requests."""
    return classified.filter(is_request())


def filter_period(df: DataFrame, period: Period) -> DataFrame:
    """Keep rows whose `ts` is within the period."""
    return df.filter(period.contains(F.col("ts")))


def drop_other_periods(df: DataFrame, period: Period) -> DataFrame:
    """Drop rows outside the period. Rows with a null `ts` are kept, as they may belong to it."""
    return df.filter(F.col("ts").isNull() | period.contains(F.col("ts")))


def mark_outside_period(classified: DataFrame, period: Period) -> DataFrame:
    """Reclassify lines outside the period, since their other errors do not affect its bill."""
    outside_class = F.when(~period.contains(F.col("ts")), LineClass.OUTSIDE_PERIOD)
    return classified.withColumn("line_class", F.coalesce(outside_class, "line_class"))


def get_rejected_lines(classified: DataFrame, period: Period) -> DataFrame:
    """Return malformed lines whose `ts` is in the period or null, with their class as `reason`."""
    malformed = classified.filter(F.col("line_class").isin(*LineClass.MALFORMED))
    return drop_other_periods(malformed, period).withColumnRenamed(
        "line_class", "reason"
    )


def with_metered_values(classified: DataFrame) -> DataFrame:
    """Replace `domain`, `country` and `bytes` with the values used for metering.

    Requests are unchanged. Timestamped rows that cannot be attributed get `INVALID_DOMAIN`, a null
    country and zero bytes. All other rows get a null domain, which marks them as unmetered.
    """
    is_unattributed = F.col("line_class").isin(*LineClass.UNATTRIBUTED)
    return classified.withColumns(
        {
            "domain": F.when(is_request(), F.col("domain")).when(
                is_unattributed, INVALID_DOMAIN
            ),
            "country": F.when(is_request(), F.col("country")),
            "bytes": F.when(is_request(), F.col("bytes")).otherwise(0),
        }
    )


def to_usage_records(classified: DataFrame) -> DataFrame:
    """Apply the metered values and drop unmetered rows."""
    return with_metered_values(classified).filter(F.col("domain").isNotNull())


def _classify_complete_row() -> Column:
    return (
        F.when(F.col("domain").isNull(), LineClass.NO_DOMAIN)
        .when(F.col("bytes").isNull(), LineClass.BAD_BYTES)
        .otherwise(LineClass.REQUEST)
    )
