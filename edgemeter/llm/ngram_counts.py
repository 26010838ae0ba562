"""Count the words and n-grams of a corpus into sharded hash tables, without pruning.

Each order requires one shuffle. Tasks pre-aggregate their n-grams and shuffle them in compressed
blocks, partitioned by the hash of the whole n-gram, so frequent words or phrases cause no skew.
Each shard's task writes its totals and emits their contributions to the next lower order.

Within a task, n-grams are the columns of a 2D array. The leading rows hold the word ids and the
remaining rows hold the `COUNT_FIELDS`. The highest order has only the first of these fields.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from edgemeter.llm.batches import LONG_SLICE_BYTES, chained, iter_slices, hash_words
from edgemeter.llm.corpus import text_bytes
from edgemeter.llm.hash_arrays import SHARD_MASK, ShardedHashTable
from edgemeter.sources.archives import arrow_file_system
from edgemeter.storage.location import Location
from edgemeter.storage.scratch import (
    create_scratch_folder,
    shuffle_cleanup,
    materialize_as_parquet,
)

# An n-gram's own count, then its statistics as a context: the sum of its successors' counts and the
# number of successors with count 1, 2, and 3 or more. Below the highest order, counts are
# continuation counts (distinct preceding words), except for n-grams at the start of a text.
COUNT_FIELDS = ("count", "total", "once", "twice", "often")
UNKNOWN_ID, START_ID, _FIRST_WORD_ID = 0, 1, 2

_END_HASH = np.zeros(1, np.uint64)
_RARE_COUNTS = (1, 2, 3, 4)
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "size": pa.int32(),
        "planes": pa.list_(pa.list_(pa.binary())),
        "summary": pa.list_(pa.int64()),
    }
)
_MAX_UNMERGED_NGRAMS = 1_200_000


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for a corpus with `tokens` total tokens and `distinct` unique tokens.

    `vocabulary` maps each word's hash to its id and count. `tables` and `rare` have one entry per
    order, starting at 1: the `COUNT_FIELDS`, and the number of n-grams with counts 1, 2, 3 and 4,
    respectively. `empty_context` holds the `COUNT_FIELDS` of the unigram context.
    """

    tokens: int
    distinct: int
    vocabulary: ShardedHashTable
    tables: list[ShardedHashTable]
    rare: list[list[int]]
    empty_context: list[int]


def count_ngrams(docs: DataFrame, order: int, tokens_per_shard: int) -> NgramCounts:
    """Count all n-grams and write the tables to scratch folders kept until the application ends."""
    spark = docs.sparkSession
    texts = docs.select(text_bytes().alias("text"))
    word_folder = create_scratch_folder(spark, "words")
    ngram_folder = create_scratch_folder(spark, "ngrams")

    word_counts = materialize_as_parquet(
        texts.mapInArrow(_count_words, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    vocab_size, num_tokens = word_counts.select(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    word_shards = ceil(vocab_size / tokens_per_shard)
    ngram_shards = ceil(num_tokens / tokens_per_shard)
    vocabulary = ShardedHashTable(
        *arrow_file_system(word_folder),
        "words",
        word_shards,
        columns=2,
        whole_keys=True,
    )
    tables = [
        ShardedHashTable(
            *arrow_file_system(ngram_folder),
            f"order{size}",
            word_shards if size == 1 else ngram_shards,
            1 if size == order else len(COUNT_FIELDS),
        )
        for size in range(1, order + 1)
    ]
    summary = np.zeros((order, len(_RARE_COUNTS) + len(COUNT_FIELDS)), np.int64)
    if num_tokens:
        shard = F.pmod(F.col("hash").bitwiseAND(SHARD_MASK), F.lit(vocabulary.shards))
        words_by_shard = word_counts.repartitionById(
            vocabulary.shards, shard.cast("int")
        )
        materialize_as_parquet(
            words_by_shard.mapInArrow(
                partial(_write_vocabulary_shard, vocabulary), "words long"
            )
        )
        _copy_to_executors_unless_mounted(word_folder, vocabulary)
        blocks = texts.mapInArrow(
            partial(_count_text_ngrams, vocabulary, tables),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        for size, table in reversed(list(enumerate(tables, 1))):
            blocks = blocks.repartitionById(table.shards, "shard").mapInArrow(
                partial(_count_shard, tables, size), from_arrow_schema(_BLOCK_SCHEMA)
            )
        summary_totals = (
            blocks.select(F.posexplode("summary")).groupBy("pos").agg(F.sum("col"))
        )
        with shuffle_cleanup(spark):
            for index, total in summary_totals.collect():
                summary.flat[index] = total
        _copy_to_executors_unless_mounted(ngram_folder, tables[0])
    counts_of_counts = summary[:, : len(_RARE_COUNTS)]
    empty_context = summary[0, len(_RARE_COUNTS) :]
    return NgramCounts(
        num_tokens,
        vocab_size,
        vocabulary,
        tables,
        counts_of_counts.tolist(),
        empty_context.tolist(),
    )


def tokenize_texts(
    texts: pa.Array, vocabulary: ShardedHashTable, padding: int
) -> tuple[np.ndarray, ...]:
    """Return the token ids, their corpus counts, and the number of tokens in each text.

    Each text becomes `padding` start markers (not counted as tokens), its words, and an end token.
    """
    hashes, lengths = _hash_tokens(texts)
    encoded = pa.array(hashes).dictionary_encode()
    vocab_entries = vocabulary.lookup(encoded.dictionary.to_numpy())
    start_offsets = np.repeat(lengths.cumsum() - lengths, padding)
    codes = np.insert(
        encoded.indices.to_numpy(), start_offsets, len(encoded.dictionary)
    )
    ids, counts = np.append(vocab_entries, [[START_ID], [0]], axis=1).take(
        codes, axis=1
    )
    return ids, counts, lengths


def _copy_to_executors_unless_mounted(
    folder: Location, table: ShardedHashTable
) -> None:
    if not table.is_mapped_in_place:
        folder.spark.sparkContext.addFile(folder.uri(), recursive=True)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes = [hash_words(text) for text in texts.to_pylist()]
    lengths = np.array([len(hashes) + 1 for hashes in word_hashes])
    return (
        np.concatenate(
            [part for hashes in word_hashes for part in (hashes, _END_HASH)]
        ),
        lengths,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch["text"], LONG_SLICE_BYTES):
            word_counts = pc.value_counts(_hash_tokens(texts)[0].view(np.int64))
            yield pa.record_batch(word_counts.flatten(), ["hash", "count"])


def _write_vocabulary_shard(
    vocabulary: ShardedHashTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one vocabulary shard. Frequent words get small ids, which compress well."""
    shard = TaskContext.get().partitionId()
    word_counts = np.hstack(
        [np.zeros((2, 0), np.int64), *(batch.columns for batch in batches)]
    )
    hashes = word_counts[0].view(np.uint64)
    sort_indices = hashes.argsort()
    counts = word_counts[1, sort_indices]
    ranks = np.empty_like(counts)
    ranks[(-counts).argsort(kind="stable")] = np.arange(len(counts))
    ids = _FIRST_WORD_ID + ranks * vocabulary.shards + shard
    vocabulary.write(shard, hashes[sort_indices], np.stack([ids, counts]))
    yield pa.record_batch({"words": [len(ids)]})


def _count_text_ngrams(
    vocabulary: ShardedHashTable,
    tables: list[ShardedHashTable],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    order = len(tables)
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            ids = tokenize_texts(texts, vocabulary, order - 1)[0]
            end_indices = np.flatnonzero(ids != START_ID)
            word_ids = [ids[end_indices - offset] for offset in reversed(range(order))]
            yield _pack_blocks(
                np.stack([*word_ids, np.ones_like(end_indices)]), order, tables[-1]
            )


def _count_shard(
    tables: list[ShardedHashTable], size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate and write one shard of `size`-word n-grams, then emit their suffixes and contexts.

    Per-order totals are propagated in `summary` rows so that a single job counts all orders.
    """
    table = tables[size - 1]
    shard = TaskContext.get().partitionId()
    summary = np.zeros((len(tables), len(_RARE_COUNTS) + len(COUNT_FIELDS)), np.int64)
    chunks = [np.zeros((size + table.columns, 0), np.int64)]
    num_unmerged = 0
    for batch in batches:
        for block in batch.to_pylist():
            if block["summary"]:
                summary.flat += np.array(block["summary"])
                continue
            chunks.append(
                _unpack_block(block["planes"], (size + table.columns, block["size"]))
            )
            num_unmerged += block["size"]
            if num_unmerged > _MAX_UNMERGED_NGRAMS:
                chunks = [_sum_by_key(np.hstack(chunks), size)[1]]
                num_unmerged = 0
    keys, ngrams = _sum_by_key(np.hstack(chunks), size)
    del chunks
    table.write(shard, keys, ngrams[size:])

    # Drop zero-count entries, which consist of start markers and occur only as contexts.
    ngrams = ngrams[: size + 1].compress(ngrams[size] > 0, axis=1)
    word_ids, counts = ngrams[:size], ngrams[size]
    context_stats = np.stack([0 * counts, counts, counts == 1, counts == 2, counts > 2])
    summary[size - 1] = [
        *((counts == rare_count).sum() for rare_count in _RARE_COUNTS),
        *context_stats.sum(1),
    ]
    lower_order_table = tables[max(size - 2, 0)]
    if size > 1:
        continuation_counts = np.where(word_ids[1] == START_ID, counts, 1)
        yield _pack_blocks(
            np.vstack([word_ids[1:], continuation_counts]), size - 1, lower_order_table
        )
        yield _pack_blocks(
            np.vstack([word_ids[:-1], context_stats]), size - 1, lower_order_table
        )
    summary_row = {
        "shard": shard % lower_order_table.shards,
        "summary": summary.ravel(),
    }
    yield pa.RecordBatch.from_pylist([summary_row], _BLOCK_SCHEMA)


def _sum_by_key(ngrams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their n-grams with summed counts."""
    keys = reduce(chained, ngrams[:size], np.zeros(1, np.uint64))
    sort_indices = keys.argsort()
    keys = keys[sort_indices]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    distinct_ngrams = ngrams.take(sort_indices[is_first], axis=1)
    duplicate_indices = np.flatnonzero(~is_first)
    group_indices = duplicate_indices - np.arange(1, len(duplicate_indices) + 1)
    for sums, counts in zip(
        distinct_ngrams[size:],
        ngrams[size:].take(sort_indices[duplicate_indices], axis=1),
    ):
        np.add.at(sums, group_indices, counts)
    return keys[is_first], distinct_ngrams


def _pack_blocks(
    ngrams: np.ndarray, size: int, table: ShardedHashTable
) -> pa.RecordBatch:
    """Aggregate n-grams and pack one block per shard, sorted by first word to compress better."""
    keys, ngrams = _sum_by_key(ngrams, size)
    rows = []
    for shard, indices in table.split(keys):
        block = ngrams.take(indices[ngrams[0, indices].argsort()], axis=1)
        rows.append(
            {"shard": shard, "size": len(indices), "planes": list(map(_packed, block))}
        )
    return pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)


def _packed(numbers: np.ndarray) -> list[bytes]:
    """Split `numbers` into byte planes, least significant first, and compress each plane."""
    shifts = range(0, int(numbers.max()).bit_length(), 8)
    return [
        zstandard.compress((numbers >> shift).astype(np.uint8), 1) for shift in shifts
    ]


def _unpack_block(packed: list[list[bytes]], shape: tuple[int, int]) -> np.ndarray:
    """Decompress a block into an n-gram array. Omitted counts default to zero."""
    ngrams = np.zeros(shape, "<i8")
    for row, planes in zip(ngrams, packed):
        for byte_index, plane in enumerate(planes):
            row.view(np.uint8)[byte_index::8] = np.frombuffer(
                zstandard.decompress(plane), np.uint8
            )
    return ngrams
