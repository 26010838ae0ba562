"""Test near-duplicate classes against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np

from edgemeter.llm.near_duplicates import near_duplicate_classes
from edgemeter.llm.order_minhash import OrderMinHash, count_matches_in_band
from tests.llm.support import (
    collect_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support.results import assert_rows


def longest_common_subsequence_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def are_similar(*texts: str) -> bool:
    left, right = (
        list(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    )
    min_matches = (len(left) + len(right)) * 4 / 9
    return (
        len(set(left) & set(right)) >= min_matches
        and longest_common_subsequence_length(left, right) >= min_matches
    )


def test_banded_alignment_is_exact_when_band_is_wide_enough():
    rng = np.random.default_rng(0)
    for _ in range(60):
        shorter, longer = (
            rng.integers(3, size=size) for size in sorted(rng.integers(1, 200, 2))
        )
        lcs_length = longest_common_subsequence_length(
            shorter.tolist(), longer.tolist()
        )
        assert (
            count_matches_in_band(shorter, longer, len(shorter) - lcs_length)
            == lcs_length
        )
        assert count_matches_in_band(shorter, longer, 0) <= lcs_length


def test_similarity_is_sensitive_to_order_and_repetition():
    minhash = OrderMinHash()
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    text = f"{first} {second}".encode()
    swapped = f"{second} {first}".encode()
    assert (minhash.sketch(text)[2] == minhash.sketch(swapped)[2]).mean() < 0.4
    assert not minhash.are_similar(text, swapped)
    assert not minhash.are_similar(b"a " * 100, b"a " * 200)
    assert minhash.are_similar(b"a " * 190, b"a " * 200)
    assert minhash.are_similar(
        f"{generate_text(3, 60)} ".encode() + text,
        text + f" {generate_text(4, 60)}".encode(),
    )


def test_classes_match_brute_force(spark):
    """Cover clusters near the similarity threshold and texts dominated by a shared passage."""
    rng, passage = Random(0), generate_text(99, 80)
    texts = [
        apply_random_edits(words(seed % 6, 100), rng.randrange(6), seed)
        for seed in range(180)
    ]
    texts += [
        f"{passage} {generate_text(1000 + seed, rng.randrange(5, 40))}"
        for seed in range(60)
    ]
    texts += [
        " ".join(words(7, 400)[start : start + 100]) for start in range(0, 300, 9)
    ]
    class_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if class_ids[i] != class_ids[j] and are_similar(texts[i], texts[j]):
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    actual = collect_by_id(
        near_duplicate_classes(make_documents(spark, list(enumerate(texts))))
    )
    assert [actual[doc_id]["class_id"] for doc_id in range(len(texts))] == class_ids
    assert 50 < len(set(class_ids)) < 200


def test_large_sparse_cluster_needs_few_alignments_per_text(spark):
    """All variants match the original, which is not a hub, but they rarely match each other."""
    alignment_count = spark.sparkContext.accumulator(0)

    class SharedBucketMinHash(OrderMinHash):
        def sketch(self, text):
            digest, size, _ = super().sketch(text)
            return digest, size, [0, 1] if b"new" in text else [0]

        def are_similar(self, left, right):
            alignment_count.add(1)
            return super().are_similar(left, right)

    def make_variant(seed: int) -> str:
        positions = Random(seed).sample(range(150), 3)
        return " ".join(
            f"new{seed}" if i in positions else w for i, w in enumerate(words(0, 150))
        )

    texts = [generate_text(0, 150), *map(make_variant, range(1000))]
    classes = near_duplicate_classes(
        make_documents(spark, list(enumerate(texts))), SharedBucketMinHash()
    )
    assert_rows(classes.select("class_id", "class_size").distinct(), (0, len(texts)))
    assert len(texts) < alignment_count.value < 20 * len(texts)


def test_edge_case_rows(spark):
    long_doc_words = words(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A  b"),
        (4, "A  b"),
        (None, "a b"),
        (4, "c"),
    ]
    rows += [
        (None, "alone"),
        (5, " ".join(long_doc_words)),
        (6, apply_random_edits(long_doc_words, 50, 0)),
    ]
    assert_rows(
        near_duplicate_classes(
            make_documents(spark, rows, "key", "node", "suspect", "sketch")
        ),
        *[(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False), (None, None, 1, True)],
        *[(4, 4, 3, True), (4, 4, 3, False), (None, 4, 3, False), (4, 4, 1, True)],
        *[(5, 5, 2, True), (6, 5, 2, False)],
    )


def test_empty_input(spark):
    assert near_duplicate_classes(make_documents(spark, [])).collect() == []
