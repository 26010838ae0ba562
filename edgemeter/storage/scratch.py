"""Storage for intermediate results that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from edgemeter.errors import InvalidArgumentError
from edgemeter.settings import overridden
from edgemeter.storage.location import Location


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """A new, empty folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return _get_checkpoint_folder(spark).make_temporary_folder(prefix)


def resolve_output_folder(
    spark: SparkSession, path: str | None, prefix: str
) -> Location:
    """Return the folder at `path`, or a new scratch folder if `path` is None."""
    return (
        create_scratch_folder(spark, prefix) if path is None else Location(spark, path)
    )


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` eagerly so that downstream consumers share one pass over the input."""
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` as Parquet in a scratch folder and read it back.

    Unlike `checkpoint_eagerly`, this supports pruning and gives joins accurate size statistics.
    """
    spark = rows.sparkSession
    table = create_scratch_folder(spark, "table") / "rows"
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    with shuffle_cleanup(spark):
        output_df.write.partitionBy(*partition_by).parquet(table.path)
    return spark.read.schema(rows.schema).parquet(table.path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it ends."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    # By default, shuffle partitions of a cached plan are not coalesced, however small they are.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with overridden(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_dir or _create_local_temp_folder(spark).path)
    return Location(spark, sc.getCheckpointDir())


def _create_local_temp_folder(spark: SparkSession) -> Location:
    if not spark.sparkContext.master.startswith("local"):
        raise InvalidArgumentError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, f"file://{tempfile.gettempdir()}").make_temporary_folder(
        "edgemeter"
    )
