"""Train a quality classifier on a bounded sample and score documents without truncation."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.llm.batches import apply_elementwise
from edgemeter.llm.byte_network import ByteNetwork
from edgemeter.llm.corpus import text_bytes
from edgemeter.storage.scratch import materialize_as_parquet

THRESHOLD = 0.3


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 * 2**20,
    steps: int = 400,
) -> ByteNetwork:
    """Train a network on the binary `quality` values that `labels` assigns to some `doc_id`s.

    The sample is deterministic and holds at most `max_rows` untruncated texts, totalling at most
    `max_bytes`. Text is the only input feature. Labels that are null, not 0 or 1, or have no
    matching document are ignored, and duplicates count once. With no labels, the network scores
    every text 0.5.
    """
    sample = select_training_sample(docs, labels, max_rows, max_bytes).collect()
    return ByteNetwork().fit(
        [row.text for row in sample], [row.quality for row in sample], steps
    )


def select_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return `text` (as bytes) and `quality` for the first labelled documents in hash order.

    The limits are applied to text lengths rather than the texts, so at most `max_bytes` of text
    is gathered on a single node, regardless of document size.
    """
    sort_keys = (F.xxhash64("doc_id"), "quality")
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    labelled_docs = materialize_as_parquet(
        docs.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumns({"digest": F.md5("text"), "bytes": F.length("text")})
        .filter(F.col("bytes") <= max_bytes)
        .distinct()
    )
    cumulative_window = Window.orderBy(*sort_keys, "digest")
    selected_keys = (
        labelled_docs.drop("text")
        .orderBy(*sort_keys, "digest")
        .limit(max_rows)
        .withColumn("bytes", F.sum("bytes").over(cumulative_window))
        .filter(F.col("bytes") <= max_bytes)
    )
    return (
        labelled_docs.join(
            F.broadcast(selected_keys), ["doc_id", "quality", "digest"], "left_semi"
        )
        .orderBy(*sort_keys, "digest")
        .select("text", "quality")
    )


def with_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a full-text `score` in [0, 1] and `predicted`: 1 if `score >= threshold`, else 0.

    Requires no shuffle, and memory overhead is independent of text length. Null and empty texts
    get the same score, as do identical texts and duplicate rows. Other columns are preserved,
    including nulls, unless an output column has the same name. Empty input gives empty output.
    """
    scored = docs.withColumn("score", _score(network))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows for which `with_quality` predicts 1, without changing the schema."""
    return docs.filter(_score(network) >= threshold)


def _score(network: ByteNetwork) -> Column:
    return apply_elementwise(network.probability, text_bytes(), pa.float64())
