"""Test that join-based operators return the same rows with broadcast joins disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter import settings
from edgemeter.llm.exact_dedup import drop_exact_copies
from edgemeter.llm.html_extraction import with_main_text
from edgemeter.llm.line_dedup import with_unique_lines
from edgemeter.llm.mixing import assign_cyclic_weights, mix_sources
from edgemeter.llm.near_duplicates import near_duplicate_classes
from tests.llm.support import make_documents, apply_random_edits, generate_text, words
from tests.support.results import to_multiset

NO_BROADCAST_SETTINGS = {
    settings.BROADCAST_LIMIT: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def mixed(docs: DataFrame) -> DataFrame:
    return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))


def extracted(docs: DataFrame) -> DataFrame:
    html = F.format_string(
        "<div><p>%s</p><p class=k>The same on every page.</p></div>", "text"
    )
    return with_main_text(docs.select(F.col("source").alias("url"), html.alias("html")))


@pytest.mark.parametrize(
    "operator",
    [drop_exact_copies, near_duplicate_classes, with_unique_lines, mixed, extracted],
)
def test_result_is_independent_of_broadcasting_and_partitioning(spark, operator):
    """Use equal numbers of exact duplicates, near-duplicates and texts with a similar last line."""
    texts = [generate_text(0, 60)] * 30 + [
        apply_random_edits(words(1, 120), 1, seed) for seed in range(30)
    ]
    texts += [f"{generate_text(seed, seed)}\npage {seed}" for seed in range(10, 40)]
    sources = ("hot", "hot", "cold", None)
    rows = [(doc_id, text, sources[doc_id % 4]) for doc_id, text in enumerate(texts)]
    docs = make_documents(spark, [*rows, rows[-1], (None, None, None)])
    expected = to_multiset(operator(docs))
    with settings.overridden(spark, NO_BROADCAST_SETTINGS):
        assert to_multiset(operator(docs.repartition(5))) == expected
