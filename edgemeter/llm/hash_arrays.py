"""Count tables with 64-bit keys, stored as sorted arrays in files that workers memory-map.

Tables are sharded by key. Each shard is written by the task that computed its counts and is never
fully loaded: the OS pages in only the data that lookups access, shared by all workers on a machine.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from edgemeter.llm.batches import chained

SHARD_MASK = 2**63 - 1
_BUCKET_BITS = 16


@dataclass
class ShardedHashTable:
    """A hash table stored in `folder` as one file per shard, prefixed with `name`.

    A bucket directory on the top 16 key bits narrows each search to a few entries. Unless
    `whole_keys` is set, only the next 32 bits are stored. For a shard of a million entries, this
    gives a false positive rate of about 1 in 300 million lookups of missing keys.
    """

    file_system: fs.FileSystem
    folder: str
    name: str
    shards: int
    columns: int
    whole_keys: bool = False
    _mapped: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def is_mapped_in_place(self) -> bool:
        """Whether the folder is mounted locally. If not, workers memory-map an `addFile` copy."""
        return self.file_system.type_name == "local"

    def split(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Partition keys by shard, yielding each shard ID with its keys' ascending indexes."""
        if not self.shards:
            return
        shard_ids = ((keys & SHARD_MASK) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        sort_order = shard_ids.argsort(kind="stable")
        for indexes in np.split(
            sort_order, np.flatnonzero(np.diff(shard_ids[sort_order])) + 1
        ):
            if len(indexes):
                yield int(shard_ids[indexes[0]]), indexes

    def write(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard of ascending keys, with one column of `values` per key. Safe to retry."""
        bucket_sizes = np.bincount(self._bucket(keys), minlength=2**_BUCKET_BITS)
        # Dictionary-encode the values, since most entries share a few combinations of counts.
        value_hashes = values[0].astype(np.uint64)
        for column in values[1:]:
            value_hashes = chained(value_hashes, column)
        codes = pa.array(value_hashes).dictionary_encode().indices.to_numpy()
        index_by_code = np.empty(codes.max(initial=-1) + 1, np.intp)
        index_by_code[codes] = np.arange(len(codes))
        arrays = {
            "directory": _downcast(np.append(0, bucket_sizes.cumsum())),
            "keys": self._stored(keys),
            "codes": _downcast(codes),
            "values": _downcast(values[:, index_by_code].ravel()),
        }
        table = pa.table({name: pa.array([array]) for name, array in arrays.items()})
        temp_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        with self.file_system.open_output_stream(temp_path) as stream:
            with pa.ipc.new_file(stream, table.schema) as writer:
                writer.write_table(table)
        self.file_system.move(temp_path, f"{self.folder}/{self._file_name(shard)}")

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of values per key, with zeros for missing keys."""
        result = np.zeros((self.columns, len(keys)), np.int64)
        for shard, indexes in self.split(keys):
            directory, stored_keys, codes, values = self._arrays(shard)
            if not len(stored_keys):
                continue
            shard_keys = keys[indexes]
            bucket = self._bucket(shard_keys)
            search_keys = self._stored(shard_keys)
            offset = directory[bucket].astype(np.intp)
            length = directory[bucket + 1] - offset
            for _ in range(int(length.max() - 1).bit_length()):
                half = length >> 1
                offset += half * (
                    stored_keys.take(offset + half, mode="clip") <= search_keys
                )
                length -= half
            hits = np.flatnonzero(
                (stored_keys.take(offset, mode="clip") == search_keys) & (length > 0)
            )
            hit_indexes = indexes[hits]
            hit_codes = codes[offset[hits]]
            for target, source in zip(result, values.reshape(self.columns, -1)):
                target[hit_indexes] = source.take(hit_codes)
        return result

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            folder = self.folder
            if not self.is_mapped_in_place:
                folder = SparkFiles.get(os.path.basename(folder))
            with pa.memory_map(f"{folder}/{self._file_name(shard)}") as source:
                batch = pa.ipc.open_file(source).get_batch(0)
            self._mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._mapped[shard]

    def _file_name(self, shard: int) -> str:
        return f"{self.name}-{shard}.arrow"

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)

    def _stored(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys
            if self.whole_keys
            else (keys >> np.uint64(32 - _BUCKET_BITS)).astype(np.uint32)
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
