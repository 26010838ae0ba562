"""Tests for exact deduplication using content-defined chunking."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from edgemeter.llm import queries
from edgemeter.llm.exact_dedup import (
    split_into_chunks,
    drop_exact_copies,
    find_exact_duplicates,
)
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_text,
    run_corpus_sql,
)
from tests.support.results import assert_rows, assert_same_table

LONG_TEXT = ". ".join(generate_text(seed, 8) for seed in range(20_000))
ROWS = [
    *[(1, "a  b"), (2, "a\t\r\n\x0b\x0cb"), (None, "a b"), (3, " a b"), (4, "a\xa0b")],
    *[
        (5, None),
        (6, ""),
        (7, "\n"),
        (8, "twice"),
        (8, "twice"),
        (8, "other"),
        (None, "alone"),
    ],
    *[(9, LONG_TEXT), (10, LONG_TEXT), (11, LONG_TEXT + "!")],
]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries.exact_duplicates)
    assert_same_table(queries.exact_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda chunk: F.length(chunk) % 2])
def test_handles_edge_cases_with_and_without_hash_collisions(spark, chunk_hash):
    expected = [
        *[(1, 1, 3, True, "a b"), (2, 1, 3, False, "a b"), (None, 1, 3, False, "a b")],
        *[(3, 3, 1, True, " a b"), (4, 4, 1, True, "a\xa0b"), (7, 7, 1, True, " ")],
        *[(5, 5, 2, True, ""), (6, 5, 2, False, ""), (None, None, 1, True, "alone")],
        *[
            (8, 8, 2, True, "twice"),
            (8, 8, 2, False, "twice"),
            (8, 8, 1, True, "other"),
        ],
        *[
            (9, 9, 2, True, LONG_TEXT),
            (10, 9, 2, False, LONG_TEXT),
            (11, 11, 1, True, LONG_TEXT + "!"),
        ],
    ]
    assert_rows(
        find_exact_duplicates(make_documents(spark, ROWS, "key", "kept"), chunk_hash),
        *((*row, sha256(text.encode()).hexdigest()) for *row, text in expected),
    )


def test_dedup_preserves_row_values_and_conflicting_columns(spark):
    extra_columns = ("key", "kept", "verdict", "rows")
    expected = [ROWS[index] for index in (0, 3, 4, 5, 7, 8, 10, 11, 12, 14)]
    deduplicated = drop_exact_copies(make_documents(spark, ROWS, *extra_columns))
    assert_rows(deduplicated, *((*row, None, *extra_columns) for row in expected))


def test_dedup_keeps_same_row_regardless_of_input_order(spark):
    rows = [(1, "text", source) for source in "cab"]
    for input_rows in (rows, rows[::-1]):
        docs = make_documents(spark, input_rows, "row", "a.b").withColumn(
            "tags", F.create_map("text", "row")
        )
        deduplicated = drop_exact_copies(docs)
        assert deduplicated.columns == docs.columns
        assert [row.source for row in deduplicated.collect()] == ["a"]


def test_chunking_is_lossless_and_stable_after_insertion(spark):
    texts = [
        LONG_TEXT[:50_000],
        "New. " + LONG_TEXT[:50_000],
        "😀" * 70_000,
        "?!." * 500,
        "",
    ]
    docs = make_documents(spark, list(enumerate(texts))).withColumn(
        "chunks", split_into_chunks(F.col("text"))
    )
    chunks_by_id = {
        doc_id: row["chunks"] for doc_id, row in collect_by_id(docs).items()
    }
    assert ["".join(chunks_by_id[doc_id]) for doc_id in sorted(chunks_by_id)] == texts
    assert (
        len(chunks_by_id[0]) > 50
        and len(set(chunks_by_id[1]) - set(chunks_by_id[0])) < 10
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
