"""An n-gram language model with interpolated modified Kneser-Ney smoothing, for perplexity.

The formulas follow Chen and Goodman (1998). The tables store counts, and discounts are applied at
scoring time. Scoring requires no shuffle: workers look up counts in memory-mapped files.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgemeter.errors import InvalidArgumentError
from edgemeter.llm.batches import apply_to_slices, chained
from edgemeter.llm.corpus import text_bytes, with_struct_fields
from edgemeter.llm.ngram_counts import (
    START_ID,
    NgramCounts,
    count_ngrams,
    tokenize_texts,
)

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
        "perplexity": pa.float64(),
    }
)


class LanguageModel:
    """A probability distribution over the training vocabulary plus one out-of-vocabulary token."""

    def __init__(self, counts: NgramCounts) -> None:
        self.counts = counts
        self.discounts = [
            np.array([0.0, *_estimate_discounts(count_of_counts)])
            for count_of_counts in counts.rare
        ]

    def scores(self, texts: pa.Array) -> pa.StructArray:
        padding = len(self.counts.tables) - 1
        token_ids, counts, lengths = tokenize_texts(
            texts, self.counts.vocabulary, padding
        )
        offsets = (lengths + padding).cumsum() - lengths - padding
        is_token = token_ids != START_ID

        def sum_log10_per_text(probabilities: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.log10(probabilities) * is_token, offsets)

        score = sum_log10_per_text(self._probabilities(token_ids))
        unigram_probs = (counts + 0.5) / (
            self.counts.tokens + 0.5 * (self.counts.distinct + 1)
        )
        n_known = np.add.reduceat(counts > 0, offsets, dtype=np.int64)
        columns = [
            lengths,
            n_known,
            sum_log10_per_text(unigram_probs),
            score,
            10 ** (-score / lengths),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_SCORES_TYPE))

    def _probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's probability given its context, interpolated across n-gram orders."""
        probability = np.full(len(token_ids), 1 / (self.counts.distinct + 1))
        context = np.array(self.counts.empty_context)[:, None]
        keys = np.zeros(1, np.uint64)
        for table, discounts in zip(self.counts.tables, self.discounts):
            # A token's context is the (n-1)-gram ending at the previous token.
            context_total = np.roll(context[1], 1)
            backoff_mass = np.roll(sum(map(np.multiply, discounts[1:], context[2:])), 1)
            keys = chained(np.roll(keys, 1), token_ids)
            context = table.lookup(keys)
            discounted_count = context[0] - discounts[np.minimum(context[0], 3)]
            np.divide(
                discounted_count + backoff_mass * probability,
                context_total,
                out=probability,
                where=context_total > 0,
            )
        return probability


def train_language_model(
    docs: DataFrame, order: int = 3, tokens_per_shard: int = 1_000_000
) -> LanguageModel:
    """Train a model by counting all n-grams of up to `order` tokens in each row's full `text`.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Duplicate
    rows are counted each time. With empty input, every token is unknown and has probability 1.

    The model is stored under `spark.checkpoint.dir` until the application ends. If that directory
    is mounted locally, workers memory-map its files in place; otherwise Spark first copies them to
    each executor.
    """
    if order < 1 or tokens_per_shard < 1:
        raise InvalidArgumentError("order and tokens_per_shard must be positive")
    return LanguageModel(count_ngrams(docs, order, tokens_per_shard))


def with_perplexity(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's log10 probability `score` and its per-token `perplexity`.

    Also adds `n_tokens`, `n_known` (tokens seen in training) and `base_score`, a unigram baseline
    with add-0.5 smoothing. Null or empty text is scored as a single end token. Memory usage scales
    only with the longest text. Duplicate rows get the same scores. Other columns pass through
    unchanged, including nulls, unless an output column overwrites them. Empty input returns an
    empty DataFrame.
    """
    return with_struct_fields(
        docs, apply_to_slices(model.scores, text_bytes(), _SCORES_TYPE)
    )


def _estimate_discounts(count_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to fixed discounts if estimation fails, as it can on small or synthetic corpora.
    """
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        count
        - (count + 1) * scale * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS
