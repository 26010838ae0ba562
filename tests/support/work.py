"""Helpers for collecting Spark job metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with each scan stage's input row count."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    row_counts = []
    yield row_counts
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    for stage_id in sorted(
        {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
    ):
        if row_count := context.statusStore().lastStageAttempt(stage_id).inputRecords():
            row_counts.append(row_count)
