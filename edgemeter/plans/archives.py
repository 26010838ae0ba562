"""Check delivered gzip logs for corruption before billing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.operators import logs
from edgemeter.operators.usage import sum_where
from edgemeter.sinks.tables import write_table
from edgemeter.sources.archives import read_archives
from edgemeter.storage.location import Location


def verify_archives(spark: SparkSession, log_dir: str, output_dir: str) -> DataFrame:
    """Read every log file in full and return an `intact` flag and metrics for each.

    A truncated file would fail a billing run, or be partially billed if read errors were ignored.
    Metrics are null for corrupt files, even if they are partly readable. The report is written to
    `archives`, and the names of corrupt files to the text list `fetch-again`.
    """
    metrics = {
        "line_count": F.count("line"),
        "request_count": F.count_if(logs.is_request()),
        "bytes_out": sum_where(logs.is_request(), "bytes"),
    }
    is_intact = F.bool_and("intact")
    file_stats = (
        logs.classify_lines(read_archives(spark, log_dir))
        .groupBy("file_name")
        .agg(
            is_intact.alias("intact"),
            *(
                F.when(is_intact, metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )
    output = Location(spark, output_dir)
    report = write_table(file_stats, output, "archives")
    corrupt_files = report.filter(~F.col("intact")).select("file_name")
    corrupt_files.write.text((output / "fetch-again").path)
    return report
