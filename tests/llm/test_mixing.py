"""Test source mixing against hand-computed targets and the balanced sampling rate invariants."""

from collections import Counter, defaultdict
from math import ceil, floor, log

import pytest

from edgemeter.llm import queries
from edgemeter.llm.mixing import assign_cyclic_weights, mix_sources, build_mixture_plan
from tests.llm.support import make_documents, run_corpus_sql
from tests.support.results import assert_same_table


def collect_by_source(plan) -> dict:
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_exponentially_tilted_rates_meet_targets_within_rounding_tolerance(
    spark, sample_dir
):
    plan = queries.source_mixture(spark, sample_dir)
    expected_sizes = run_corpus_sql(
        sample_dir, queries.source_mixture, "document_sizes"
    )
    assert_same_table(plan.select("doc_id", "size", "source_size"), expected_sizes)
    source_groups = collect_by_source(plan).values()
    assert sum(
        rows[0].target - rows[0].source_size for rows in source_groups
    ) == pytest.approx(0, abs=1)
    for rows in source_groups:
        tilts = [
            log(row.rate) / row.size for row in rows if 0 < row.rate < 3 and row.size
        ]
        assert max(tilts, default=0) == pytest.approx(min(tilts, default=0))
        assert sum(row.rate * row.size for row in rows) == pytest.approx(rows[0].target)
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.02)
        assert all(floor(row.rate) <= row.copies <= ceil(row.rate) <= 3 for row in rows)


def test_edge_case_rows_and_budget_redistribution(spark):
    """Sources a and d are capped at 30 and 0 of the 600,000 words. The rest is split 2:1:2."""
    rows = [(1, "w " * 10, "a"), (2, None, "d"), (3, "", "d"), (4, "w " * 399_990, "b")]
    rows += [(doc_id, "w " * 500, "c") for doc_id in range(10, 210)]
    rows += [(None, f"{i} " * 500, None) for i in range(100)] * 2
    docs = make_documents(spark, rows, "size", "key", "plan", "copies", "place")
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    rows_by_source = collect_by_source(build_mixture_plan(docs, weights))
    targets = {source: group[0].target for source, group in rows_by_source.items()}
    assert targets == pytest.approx(
        {"a": 30, "b": 239_988, "c": 119_994, "d": 0, None: 239_988}
    )
    sampled_sizes = {
        source: sum(row.taken for row in group)
        for source, group in rows_by_source.items()
    }
    assert sampled_sizes == {"a": 30, "b": 399_990, "c": 120_000, "d": 0, None: 240_000}

    mixed = mix_sources(docs.repartition(5), weights)
    expected_ids = [
        row.doc_id
        for group in rows_by_source.values()
        for row in group
        for _ in range(row.copies)
    ]
    assert mixed.columns == docs.columns
    assert Counter(
        row.doc_id for row in mixed.filter("plan = 'plan'").collect()
    ) == Counter(expected_ids)


def test_source_without_weight_is_not_sampled(spark):
    docs = make_documents(spark, [(1, "a b", "listed"), (2, "c d", "unlisted")])
    weights = spark.createDataFrame(
        [("listed", 1), ("absent", 9)], "source string, weight int"
    )
    assert dict(
        build_mixture_plan(docs, weights).select("doc_id", "copies").collect()
    ) == {1: 2, 2: 0}


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert build_mixture_plan(docs, assign_cyclic_weights(docs, (1,))).collect() == []
