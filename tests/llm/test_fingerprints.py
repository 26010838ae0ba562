"""Tests comparing fingerprint estimates with the exact Jaccard similarity of shingles."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from edgemeter.llm.fingerprints import Fingerprinter, with_fingerprint
from tests.llm.support import make_documents, generate_text, words


@pytest.mark.parametrize("bits", [1, 8])
def test_estimates_are_unbiased_for_dense_and_sparse_bins(spark, bits):
    fingerprinter, rows = Fingerprinter(bits=bits), []
    for size in (12, 600):
        for offset in (0, size // 6, size // 2, size):
            for seed in range(30):
                tokens = words(seed, 2 * size + 4)
                pair = (
                    " ".join(tokens[start : start + size + 4]) for start in (0, offset)
                )
                rows.append((size, (size - offset) / (size + offset), *pair))
    pairs = spark.createDataFrame(rows, "size int, exact double, a string, b string")
    pairs = pairs.withColumns(
        {side: fingerprinter.fingerprint(F.col(side)) for side in "ab"}
    )
    similarity = fingerprinter.similarity(F.col("a"), F.col("b"))
    for _, exact, estimates in (
        pairs.groupBy("size", "exact").agg(F.array_agg(similarity)).collect()
    ):
        assert mean(estimates) == pytest.approx(exact, abs=0.06 if bits == 1 else 0.03)
        assert all(
            0 <= estimate <= 1 and abs(estimate - exact) < 0.35
            for estimate in estimates
        )
        assert exact < 1 or set(estimates) == {1}


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(0, 200_000)
    duplicate_groups = [
        [None, "", " \n"],
        ["a", "a"],
        ["A"],
        ["a  b", "a\tb"],
        [long_text],
        [long_text + long_text[::-1]],
    ]
    rows = [
        (group_id or None, text)
        for group_id, texts in enumerate(duplicate_groups)
        for text in texts
    ]
    fingerprinted = with_fingerprint(make_documents(spark, rows, "fingerprint"))
    actual = fingerprinted.select("doc_id", "fingerprint").collect()
    assert len(actual) == len(rows) and {len(row.fingerprint) for row in actual} == {
        256
    }
    assert (
        len(set(actual))
        == len({row.fingerprint for row in actual})
        == len(duplicate_groups)
    )
    assert "Python" not in fingerprinted._jdf.queryExecution().executedPlan().toString()
    assert with_fingerprint(make_documents(spark, [])).collect() == []
