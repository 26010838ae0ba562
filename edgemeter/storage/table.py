"""Parquet tables with a commit log that applies each change exactly once."""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.storage.location import Location

_PARTITION_COLUMN = "part"
_COMPACTION_INTERVAL = 8


class StoredTable:
    """A table with Parquet partitions under `data/` and a commit log under `commits/`.

    Each change writes the affected partitions to a new folder and then adds one commit file. This
    makes writes atomic and idempotent: an interrupted job leaves the last committed state readable,
    and an already committed change ID is skipped. Partition values must be plain words, numbers or
    dates. Concurrent writers are not supported.
    """

    def __init__(self, location: Location, schema: str) -> None:
        self.location = location
        self.schema = schema
        self._changes: list[str] = []
        self._partitions: dict[str, str] = {}

    def applied_changes(self) -> list[str]:
        """Replay any new commits and return the committed change IDs, oldest first."""
        while commit := self._next_commit().read_json():
            self._changes.append(commit["change"])
            for name in commit["emptied"]:
                self._partitions.pop(name, None)
            self._partitions |= commit["written"]
        return self._changes

    def partitions(self) -> dict[str, str]:
        """Return a mapping from each partition to its current folder."""
        self.applied_changes()
        return self._partitions

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current table state, optionally limited to the given partitions."""
        spark = self.location.spark
        folders = [
            (self.location / folder).path
            for name, folder in self.partitions().items()
            if partitions is None or name in partitions
        ]
        return spark.read.schema(self.schema).parquet(*folders)

    def append(
        self, change_id: str, df: DataFrame, emptying: Collection[str] = ()
    ) -> None:
        """Append `df` as a new partition, and drop the `emptying` partitions in the same commit."""
        self.replace(
            change_id, df, F.lit(f"added-{len(self.applied_changes()) + 1}"), emptying
        )

    def replace(
        self,
        change_id: str,
        df: DataFrame,
        partition: Column,
        emptying: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any others listed in `emptying`."""
        if change_id in self.applied_changes():
            return
        folder = f"data/{len(self._changes) + 1}-{uuid.uuid4().hex}"
        target = self.location / folder
        df.withColumn(_PARTITION_COLUMN, partition).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(target.path)
        written_partitions = {
            name.partition("=")[2]: f"{folder}/{name}" for name in target.names()
        }
        commit = {
            "change": change_id,
            "emptied": list(emptying),
            "written": written_partitions,
        }
        self._next_commit().write_json(commit)

    def merge(
        self,
        change_id: str,
        df: DataFrame,
        partition: Column,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert `df`, using `combine` to reduce the existing and new rows to one row per key.

        Only the affected partitions are read and rewritten. An extra pass over `df` collects their
        values, so cache `df` if it is expensive to compute. `partition` must have bounded
        cardinality, such as a calendar unit or a bucket number.
        """
        if change_id in self.applied_changes():
            return
        affected_partitions = {
            row[0] for row in df.select(partition.cast("string")).distinct().collect()
        }
        merged = combine(self.read(affected_partitions).unionByName(df)).withColumn(
            _PARTITION_COLUMN, partition
        )
        self.replace(
            change_id,
            merged.hint("rebalance", _PARTITION_COLUMN),
            F.col(_PARTITION_COLUMN),
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced partition folders for retention cleanup. Call only between writes."""
        active_folders = set(self.partitions().values())
        all_folders = (
            f"data/{version}/{partition}"
            for version in (self.location / "data").names()
            for partition in (self.location / "data" / version).names()
        )
        return [
            (self.location / folder).path
            for folder in all_folders
            if folder not in active_folders
        ]

    def _next_commit(self) -> Location:
        return self.location / "commits" / f"{len(self._changes) + 1:010d}.json"


class AccumulatingTable:
    """Incremental aggregates whose write cost scales with the batch size, not the table size.

    Batches are appended, and `combine` reduces all partitions to one row per key on read. Every 8th
    commit compacts the last 8 into one partition, every 64th the last 64, and so on. The partition
    count and write amplification therefore grow logarithmically with the number of commits.
    """

    def __init__(
        self, location: Location, schema: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.parts = StoredTable(location, schema)
        self._combine = combine

    def add(self, change_id: str, df: DataFrame) -> None:
        next_version, compaction_span = len(self.parts.applied_changes()) + 1, 1
        while next_version % (compaction_span * _COMPACTION_INTERVAL) == 0:
            compaction_span *= _COMPACTION_INTERVAL
        versions = {
            name: int(name.rpartition("-")[2]) for name in self.parts.partitions()
        }
        to_compact = [
            name for name in versions if versions[name] > next_version - compaction_span
        ]
        if to_compact:
            df = self._combine(self.parts.read(to_compact).unionByName(df))
        self.parts.append(change_id, df, emptying=to_compact)

    def read(self) -> DataFrame:
        return self._combine(self.parts.read())
