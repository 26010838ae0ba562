"""Helpers for applying Python functions to text in Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_SLICE_BYTES = 8 * 2**20
# For operations that run once per distinct word: larger slices have a lower ratio of distinct words.
LONG_SLICE_BYTES = 16 * 2**20
# For operations whose memory usage is several times the input size.
SHORT_SLICE_BYTES = 2**20
_WORD_BATCH_SIZE = 2**14


def iter_slices(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split a batch into slices of at most `max_bytes`. An oversized row gets its own slice."""
    if batch.nbytes <= max_bytes or len(batch) == 1:
        yield batch
    else:
        yield from iter_slices(batch[: len(batch) // 2], max_bytes)
        yield from iter_slices(batch[len(batch) // 2 :], max_bytes)


def apply_to_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column | str,
    return_type: pa.DataType,
    max_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of a column as an Arrow UDF. It must return one result per value."""
    return apply_to_slices_iter(
        lambda chunk: [func(chunk)], values, return_type, max_bytes
    )


def apply_to_slices_iter(
    func: Callable[[pa.Array], Iterable[pa.Array]],
    values: Column | str,
    return_type: pa.DataType,
    max_bytes: int = _SLICE_BYTES,
) -> Column:
    """Like `apply_to_slices`, but for a function that yields its results incrementally."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, max_bytes):
                yield from func(chunk)
                # Workers are reused across tasks and would otherwise retain unused Arrow memory.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, from_arrow_type(return_type))(values)


def apply_elementwise(
    func: Callable, values: Column, return_type: pa.DataType
) -> Column:
    def process_slice(chunk: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in chunk.to_pylist()], return_type)

    return apply_to_slices(process_slice, values, return_type)


def map_distinct_words(
    words: pa.ListArray, func: Callable[[list[str]], pa.Array]
) -> pa.ListArray:
    """Map every word through `func`, which receives the distinct words in sorted batches."""
    encoded = words.values.dictionary_encode()
    sort_order = pc.sort_indices(encoded.dictionary)
    distinct = encoded.dictionary.take(sort_order).cast(pa.string())
    starts = range(0, max(len(distinct), 1), _WORD_BATCH_SIZE)
    batches = (distinct.slice(start, _WORD_BATCH_SIZE).to_pylist() for start in starts)
    pa.default_memory_pool().release_unused()
    results = pa.concat_arrays(list(map(func, batches)))
    mapped_values = results.take(pc.sort_indices(sort_order)).take(encoded.indices)
    return pa.ListArray.from_arrays(words.offsets, mapped_values)


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def chained(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with its next value using the SplitMix64 mixer."""
    mixed = (hashes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + values.astype(
        np.uint64
    )
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
