"""Reader for gzip logs that may be corrupt.

Spark's text reader either fails on a corrupt archive or silently skips the rest of it. To report
which files are intact, tasks decompress them in Python, one bounded block at a time.
"""

import codecs
import gzip
import heapq
import re
import sys
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil
from posixpath import basename

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from edgemeter import settings
from edgemeter.storage.location import Location

_ARCHIVE_BYTES_PER_TASK = 64 * 2**20
_TEXT_BYTES_PER_BLOCK = 4 * 2**20
_BLOCK_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line": pa.binary(), "intact": pa.bool_()}
)

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_archives(spark: SparkSession, log_dir: str) -> DataFrame:
    """Decompress every log file in a folder, reading corrupt files up to the first error.

    Each file yields one row per `line`, plus a final row with a null `line` and the `intact` flag.
    File system errors are not treated as corruption: they fail the task, which is retried.
    """
    file_system, folder = arrow_file_system(Location(spark, log_dir))
    prefix = settings.log_file_prefix(spark)
    archives = [
        entry
        for entry in file_system.get_file_info(fs.FileSelector(folder))
        if entry.is_file
        and entry.base_name.startswith(prefix)
        and entry.base_name.endswith(settings.LOG_FILE_SUFFIX)
    ]
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        ceil(sum(entry.size for entry in archives) / _ARCHIVE_BYTES_PER_TASK),
    )
    paths = pa.array([entry.path for entry in archives], pa.string())
    task_ids = pa.array(
        assign_tasks_by_size([entry.size for entry in archives], num_tasks), pa.int32()
    )
    decompressed = (
        spark.createDataFrame(pa.table({"path": paths, "task": task_ids}))
        .repartitionById(num_tasks, "task")
        .mapInArrow(
            partial(_decompress_archives, file_system), from_arrow_schema(_BLOCK_SCHEMA)
        )
    )
    return decompressed.withColumn("line", F.col("line").cast("string"))


def assign_tasks_by_size(sizes: Sequence[int], num_tasks: int) -> list[int]:
    """Return a task ID for each size, assigning the largest first to the least-loaded task."""
    task_loads = [(0, task_id) for task_id in range(num_tasks)]
    task_ids = [0] * len(sizes)
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        load, task_ids[index] = task_loads[0]
        heapq.heapreplace(task_loads, (load + sizes[index], task_ids[index]))
    return task_ids


def arrow_file_system(location: Location) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path that a Python task uses to access a location."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location.uri()))


def _decompress_archives(
    file_system: fs.FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with file_system.open_input_file(path) as archive:
                yield from _decompress_archive(basename(path), archive)


def _decompress_archive(
    file_name: str, archive: pa.NativeFile
) -> Iterator[pa.RecordBatch]:
    intact = archive.size() > 0
    try:
        with gzip.open(archive) as stream:
            # Strip the byte order mark from the first line, as Spark's text reader does.
            block = _read_block(stream).removeprefix(codecs.BOM_UTF8)
            while block:
                yield _build_record_batch(file_name, block.splitlines(), None)
                block = _read_block(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        intact = False
    yield _build_record_batch(file_name, [None], intact)


def _read_block(stream: gzip.GzipFile) -> bytes:
    return stream.read(_TEXT_BYTES_PER_BLOCK) + stream.readline()


def _build_record_batch(
    file_name: str, lines: list[bytes | None], intact: bool | None
) -> pa.RecordBatch:
    columns = [pa.repeat(file_name, len(lines)), lines, [intact] * len(lines)]
    return pa.record_batch(columns, schema=_BLOCK_SCHEMA)
