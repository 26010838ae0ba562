"""Corpus pipeline from raw documents to token ids: quality filter, deduplicate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return rows of `docs` unchanged, preserving the input schema. Every stage treats null
text as empty, passes through nulls in other columns, never truncates text, and returns an empty
result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from edgemeter.llm.corpus import read_table
from edgemeter.llm.exact_dedup import drop_exact_copies
from edgemeter.llm.mixing import assign_cyclic_weights, mix_sources
from edgemeter.llm.near_duplicates import drop_near_duplicates
from edgemeter.llm.piece_model import load_piece_model
from edgemeter.llm.quality import drop_low_quality, fit_quality_classifier
from edgemeter.llm.queries import SOURCE_WEIGHTS
from edgemeter.llm.sentence_pieces import with_piece_ids
from edgemeter.storage.scratch import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts up to whitespace, keeping one row with the smallest id (nulls last)."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so that each source's share of words matches its weight.

    Upsampled rows keep their id. The null source sorts last, and a hash breaks ties on size.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, adding or overwriting `ids` and `n_ids`."""
    return with_piece_ids(docs, load_piece_model())


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
