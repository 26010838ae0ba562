"""Gzip text output with high-cardinality partitioning, where file creation dominates the cost."""

import gzip
import os
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from edgemeter.sinks.text import replace_lines
from edgemeter.storage.location import Location
from edgemeter.storage.scratch import materialize_as_parquet

# The partition folder value that Spark reads as null.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_GZIP_LEVEL = 6


def replace_gzip_folders(df: DataFrame, folder: Location, partition_by: str) -> None:
    """Overwrite a folder with the `line` column as gzip text, partitioned by `partition_by`.

    Partition values must be valid in a path without escaping. A small partition gets one file, and
    a large one is split across as many tasks as needed.

    On a mounted file system, Hadoop without its native library spawns a `chmod` process for every
    folder, file and checksum. To avoid that, tasks write the files directly on such file systems,
    using hidden staging names until all files are complete.
    """
    rebalanced = df.select("line", partition_by).hint("rebalance", partition_by)
    parsed_uri = urlsplit(folder.uri())
    if parsed_uri.scheme != "file":
        replace_lines(rebalanced, folder, partition_by, compression="gzip")
        return
    root = unquote(parsed_uri.path)
    # Clear existing files with an empty overwrite, and defer `_SUCCESS` until the data is written.
    (
        rebalanced.limit(0)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .partitionBy(partition_by)
        .text(folder.path)
    )
    _publish(
        materialize_as_parquet(_write_staging_files(rebalanced, root, partition_by))
    )
    open(os.path.join(root, "_SUCCESS"), "x").close()


def _write_staging_files(df: DataFrame, root: str, partition_by: str) -> DataFrame:
    """Write a hidden file per task and partition value; return its final `subfolder` and `name`.

    Each task attempt uses a unique file name, so output from failed attempts is never published.
    """

    def iter_text_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["value"])
            lines = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line"]
            )
            joined = pc.binary_join(lines, pa.scalar(b"\n", batch["line"].type))
            yield from zip(runs.values.to_pylist(), joined.to_pylist())

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{uuid.uuid4()}.txt.gz"
        subfolders = []
        for value, blocks in groupby(iter_text_blocks(batches), itemgetter(0)):
            subfolders.append(os.path.join(root, f"{partition_by}={value}"))
            os.makedirs(subfolders[-1], exist_ok=True)
            with gzip.open(
                os.path.join(subfolders[-1], f".{name}"), "xb", _GZIP_LEVEL
            ) as file:
                file.writelines(block + b"\n" for _, block in blocks)
        if subfolders:
            yield pa.record_batch(
                {"subfolder": subfolders, "name": [name] * len(subfolders)}
            )

    value = F.coalesce(partition_by, F.lit(_NULL_PARTITION_NAME)).alias("value")
    line = F.coalesce("line", F.lit("")).cast("binary").alias("line")
    sorted_df = df.select(value, line).sortWithinPartitions("value")
    return sorted_df.mapInArrow(write_batches, "subfolder string, name string")


def _publish(staged_files: DataFrame) -> None:
    def commit_file(staged_file: Row) -> None:
        target = os.path.join(staged_file.subfolder, staged_file.name)
        if not os.path.exists(target):
            os.rename(
                os.path.join(staged_file.subfolder, f".{staged_file.name}"), target
            )

    staged_files.foreach(commit_file)
