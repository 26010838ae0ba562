"""Queries over the full `documents`, `labels` and `pages` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.llm.corpus import read_table
from edgemeter.llm.exact_dedup import find_exact_duplicates
from edgemeter.llm.html_extraction import with_main_text
from edgemeter.llm.language_model import train_language_model, with_perplexity
from edgemeter.llm.line_dedup import with_unique_lines
from edgemeter.llm.mixing import assign_cyclic_weights, build_mixture_plan
from edgemeter.llm.near_duplicates import near_duplicate_classes
from edgemeter.llm.piece_model import load_piece_model
from edgemeter.llm.quality import fit_quality_classifier, with_quality
from edgemeter.llm.sentence_pieces import with_piece_ids
from edgemeter.llm.token_counts import WordPieceAutomaton, with_token_counts

SOURCE_WEIGHTS = (5, 2, 1)
_FOLDS = 5


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return with_main_text(pages).select("page_id", "url", "text", "n_chars")


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    docs = read_table(spark, data_dir, "documents")
    return with_unique_lines(docs).select("doc_id", "text", "n_lines", "n_removed")


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a trigram model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold() == 1
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return with_perplexity(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's greedy WordPiece tokens using a SentencePiece vocabulary."""
    automaton = WordPieceAutomaton.from_piece_model(load_piece_model(model_path))
    counts = with_token_counts(read_table(spark, data_dir, "documents"), automaton)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document, cycling source weights through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return build_mixture_plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold() == 0
    )
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold() != 0)
    scored = with_quality(docs, fit_quality_classifier(docs, labels))
    return scored.select("doc_id", "held_out", "score", "predicted")


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to its text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = with_piece_ids(docs, load_piece_model(model_path), verify=True)
    return encoded.select("doc_id", "ids", "n_ids", "round_trip")


def _assign_fold() -> Column:
    """Assign a deterministic fold by hashing `doc_id`. Null ids go to the last fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % _FOLDS, F.lit(_FOLDS - 1))
