"""Shared streaming utilities for reading a folder as a stream and writing streams to tables."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgemeter.errors import MeteringError, OutOfOrderFeedError
from edgemeter.settings import listing_settings, overridden
from edgemeter.sources.warehouse import TABLE_SCHEMAS
from edgemeter.storage.location import Location
from edgemeter.storage.scratch import cached

_STREAM_SETTINGS = {
    # Keep state off-heap, checkpoint only the changelog, and skip counting state rows.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each partition before the shuffle to reduce skew from busy bots.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # No job waits for the watermark to publish, so state eviction can wait for the next batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the schema of a warehouse table.

    By default a run reads all new files in one batch, so files written together are not split up.
    `files_per_batch` batches them by modification time, which an order-sensitive job may reject.
    """
    # By default the file source ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class Flow:
    """A single streaming query within a job.

    `store` receives each batch with an id that is stable across retries. Stored tables apply
    each id only once, which gives exactly-once output.
    """

    name: str
    rows: DataFrame
    store: Callable[[str, DataFrame], None]
    output_mode: str = "append"
    # Cache and materialize each batch first. Unnecessary for a stateless flow that reads it once.
    cache_batches: bool = True


class StreamJob(ABC):
    """A streaming job with tables and checkpoints under one folder, safe to stop at any time.

    `state_partitions` is fixed by the first run; it defaults to `spark.sql.shuffle.partitions`.
    """

    def __init__(self, output: Location, state_partitions: int | None = None) -> None:
        self.output = output
        self._queries: dict[str, Future[StreamingQuery]] = {}
        self._settings = _STREAM_SETTINGS | listing_settings(output.spark)
        if state_partitions is not None:
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)

    @abstractmethod
    def flows(self, stream: DataFrame) -> list[Flow]:
        """Return the queries to run on the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the stored tables."""

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run in micro-batches, then stop."""
        with overridden(self.output.spark, self._settings), ExitStack() as stack:
            queries, batch_errors = [], []
            for flow in self.flows(stream):
                queries.append(self._start(flow, batch_errors))
                stack.callback(queries[-1].stop)
            try:
                for query in queries:
                    query.awaitTermination()
            except StreamingQueryException as error:
                if batch_errors:
                    raise batch_errors[0] from error
                raise

    def checkpoint(self, flow_name: str) -> Location:
        return self.output / "checkpoints" / flow_name

    def observed(self, flow_name: str) -> dict:
        """Return the metrics observed under `flow_name`, once the current batch has been read.

        The progress report has the same metrics, but only after the batch is committed.
        """
        execution = (
            self._queries[flow_name].result()._jsq.streamingQuery().lastExecution()
        )
        return json.loads(execution.observedMetrics().apply(flow_name).json())

    def _start(self, flow: Flow, batch_errors: list[MeteringError]) -> StreamingQuery:
        def write_batch(batch: DataFrame, batch_number: int) -> None:
            with _materialize_batch(batch) if flow.cache_batches else nullcontext():
                try:
                    flow.store(f"batch-{batch_number}", batch)
                except MeteringError as error:
                    batch_errors.append(error)
                    raise

        # The first batch can begin before `start` returns.
        query_future = self._queries[flow.name] = Future()
        query_future.set_result(
            flow.rows.writeStream.outputMode(flow.output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", self.checkpoint(flow.name).path)
            .trigger(availableNow=True)
            .start()
        )
        return query_future.result()


class HighWaterMark:
    """Persists stream progress after each batch, so a retried batch sees the same mark."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def before(self, batch_id: str) -> list | None:
        entry = (
            self._folder / f"{_parse_batch_number(batch_id) - 1:010d}.json"
        ).read_json()
        return entry and entry["mark"]

    def latest(self) -> list | None:
        file_names = self._folder.names()
        return (
            (self._folder / file_names[-1]).read_json()["mark"] if file_names else None
        )

    def advance(self, batch_id: str, mark: list | None) -> None:
        mark_file = self._folder / f"{_parse_batch_number(batch_id):010d}.json"
        if not mark_file.exists():
            mark_file.write_json(
                {"mark": max(mark or [], self.before(batch_id) or []) or None}
            )

    @contextmanager
    def in_order(
        self, batch_id: str, first: list | None, last: list | None
    ) -> Iterator[None]:
        """Reject a batch before any writes if its `first` arrival precedes the high-water mark."""
        if first and first < (self.before(batch_id) or first):
            raise OutOfOrderFeedError(f"a record of {first[0]} came after later ones")
        yield
        self.advance(batch_id, last)


def get_arrival_range(df: DataFrame, *tie_breakers: str) -> list[list | None]:
    """Return the first and last arrival, each as `[received_at as a string, *tie_breakers]`."""
    arrival = F.struct("received_at", *tie_breakers)
    bounds = (
        agg_fn(F.when(F.col("received_at").isNotNull(), arrival))
        for agg_fn in (F.min, F.max)
    )
    formatted_bounds = (
        bound.withField("received_at", bound["received_at"].cast("string"))
        for bound in bounds
    )
    return [bound and list(bound) for bound in df.select(*formatted_bounds).first()]


@contextmanager
def _materialize_batch(batch: DataFrame) -> Iterator[None]:
    with cached(batch):
        # The batch must be evaluated to commit state, even if its output is already stored.
        batch.count()
        yield


def _parse_batch_number(batch_id: str) -> int:
    return int(batch_id.removeprefix("batch-"))
