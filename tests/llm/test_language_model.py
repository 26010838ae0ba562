"""Test the language model against a pure-Python Kneser-Ney reference implementation."""

from collections import Counter, defaultdict
from math import log10
from random import Random
from zlib import crc32

import pytest
from pyarrow import fs

from edgemeter.llm import ngram_counts, queries
from edgemeter.llm.corpus import read_table
from edgemeter.llm.language_model import train_language_model, with_perplexity
from edgemeter.sources.archives import arrow_file_system
from tests.llm.support import collect_by_id, make_documents, generate_text

START, END = "start", "end"


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


def ngrams(text: str | None, order: int) -> list[tuple]:
    padded = [START] * (order - 1) + tokens(text)
    return list(zip(*(padded[offset:] for offset in range(order))))


class ReferenceModel:
    def __init__(self, texts: list, order: int) -> None:
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        self.words = Counter(token for text in texts for token in tokens(text))
        self.kept = Counter()
        self.total = Counter()
        self.set_aside = defaultdict(float)
        for _ in range(order):
            count_freqs = Counter(counts.values())
            discounts = [0.5, 1, 1.5]
            if all(count_freqs[count] for count in (1, 2, 3, 4)):
                scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = [
                    k - (k + 1) * scale * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                discounts = estimates if min(estimates) > 0 else discounts
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += discounts[min(count, 3) - 1]
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (self.kept[ngram] + self.set_aside[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    rng = Random(0)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(30))
        for _ in range(150)
    ]
    train_texts = [*texts[:120], texts[0], None, "", "É A\x0ba\xa0b"]
    rows = [
        (None, text) for text in [*texts[110:], None, "", "é a a\xa0B", "new words"] * 2
    ]
    model = train_language_model(
        make_documents(spark, [(1, text) for text in train_texts]), order, 700
    )
    reference = ReferenceModel(train_texts, order)
    context = ngrams(texts[0], order)[5][:-1]
    assert sum(
        reference.probability((*context, w)) for w in [*reference.words, "?"]
    ) == pytest.approx(1)
    assert model.counts.tokens == reference.words.total()
    scored = with_perplexity(
        make_documents(spark, rows, "score", "record"), model
    ).collect()
    assert [row.record for row in scored] == ["record"] * len(rows)
    for row in scored:
        counts = [reference.words[token] for token in tokens(row.text)]
        smoothed_total = reference.words.total() + 0.5 * (len(reference.words) + 1)
        score = sum(
            log10(reference.probability(ngram)) for ngram in ngrams(row.text, order)
        )
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        assert row.base_score == pytest.approx(
            sum(log10((c + 0.5) / smoothed_total) for c in counts)
        )
        assert (row.score, row.perplexity) == pytest.approx(
            (score, 10 ** (-score / len(counts)))
        )


def test_scores_long_texts_across_multiple_shards(spark):
    docs = make_documents(spark, [(1, generate_text(0, 300_000)), (2, "a " * 100_000)])
    scored = with_perplexity(docs, train_language_model(docs, tokens_per_shard=40_000))
    counts = sorted(scored.select("n_tokens", "n_known").collect())
    assert counts == [(100_001, 100_001), (300_001, 300_001)]


def test_empty_input(spark):
    model = train_language_model(make_documents(spark, []))
    assert with_perplexity(make_documents(spark, []), model).collect() == []
    row = with_perplexity(make_documents(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)


def test_model_on_remote_file_system_is_copied_to_workers(spark, monkeypatch):
    def fake_remote_file_system(folder):
        local_fs, path = arrow_file_system(folder)
        return fs.SubTreeFileSystem("/", local_fs), path.lstrip("/")

    docs = make_documents(
        spark, [(doc_id, generate_text(doc_id, 50, variety=20)) for doc_id in range(5)]
    )
    expected = collect_by_id(with_perplexity(docs, train_language_model(docs)))
    monkeypatch.setattr(ngram_counts, "arrow_file_system", fake_remote_file_system)
    assert collect_by_id(with_perplexity(docs, train_language_model(docs))) == expected


def test_query_trains_on_four_folds_and_beats_unigram_baseline_on_holdout(
    spark, sample_dir
):
    docs = collect_by_id(read_table(spark, sample_dir, "documents"))
    held_out = {doc_id for doc_id in docs if crc32(str(doc_id).encode()) % 5 == 1}
    token_counts = Counter(
        token
        for doc_id in docs.keys() - held_out
        for token in tokens(docs[doc_id]["text"])
    )
    total = token_counts.total()
    smoothed_total = total + 0.5 * (len(token_counts) + 1)
    scored = collect_by_id(queries.perplexities(spark, sample_dir))
    for doc_id, doc in docs.items():
        row, counts = scored[doc_id], [
            token_counts[token] for token in tokens(doc["text"])
        ]
        assert (row["held_out"], row["train_tokens"]) == (doc_id in held_out, total)
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            sum(map(bool, counts)),
        )
        base_score = sum(log10((count + 0.5) / smoothed_total) for count in counts)
        assert row["base_score"] == pytest.approx(base_score)
    score, base_score = (
        sum(scored[doc_id][name] for doc_id in held_out)
        for name in ("score", "base_score")
    )
    assert base_score < score < 0
