"""Tests for the n-gram language model with deleted interpolation."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import language_model, pooling, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    split_lowercase_words,
    generate_text,
    collect_dicts,
)
from tests.support import get_snapshot_path

END, START = object(), object()


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + split_lowercase_words(text) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceLanguageModel:
    def __init__(self, texts):
        self.ngrams = Counter(
            ngram
            for text in texts
            for n in (1, 2, 3)
            for ngram in extract_ngrams(text, n)
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.ngrams)

    def estimate(self, ngram):
        context_count = self.contexts[ngram[:-1]]
        return self.ngrams[ngram] / max(context_count, 1), (
            context_count.bit_length() if ngram[1:] else min(context_count, 1)
        )

    def probability(self, ngram, weights, vocab_size):
        if not ngram:
            return 1 / (vocab_size + 1)
        estimate, bucket = self.estimate(ngram)
        weight = weights[len(ngram) - 1][bucket]
        return weight * estimate + (1 - weight) * self.probability(
            ngram[1:], weights, vocab_size
        )


@pytest.mark.parametrize("cohort_shards", [2, 2048])
def test_scores_match_reference_model_across_many_shards(
    spark, monkeypatch, cohort_shards
):
    monkeypatch.setattr(pooling, "KEYS_PER_SHARD", 5000)
    monkeypatch.setattr(pooling, "SHARDS_PER_COHORT", cohort_shards)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 25, 5 * seed) for seed in range(60)),
    ]
    scored = language_model.score_corpus(corpus(spark, texts), F.col("doc_id") % 5 != 2)
    reference = ReferenceLanguageModel(
        [text for i, text in enumerate(texts) if i % 5 != 2]
    )
    scores = collect_by_doc_id(scored.scores)
    total_tokens = reference.contexts[()]
    for doc_id, text in enumerate(texts):
        row, counts = scores[doc_id], [
            reference.ngrams[ngram] for ngram in extract_ngrams(text, 1)
        ]
        trigram_probs = [
            reference.probability(g, scored.weights, reference.vocabulary)
            for g in extract_ngrams(text, 3)
        ]
        add_one_probs = [
            (count + 1) / (total_tokens + reference.vocabulary + 1) for count in counts
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            sum(map(bool, counts)),
        )
        assert (row["train_tokens"], row["trained"]) == (total_tokens, doc_id % 5 != 2)
        assert row["unigram_score"] == pytest.approx(
            sum(map(math.log10, add_one_probs))
        )
        assert row["score"] == pytest.approx(sum(map(math.log10, trigram_probs)))


def test_weights_maximize_leave_one_out_likelihood(spark):
    texts = [
        f"{generate_text(seed % 7, 12)} {generate_text(seed, 20)}" for seed in range(40)
    ]
    tuning_filter = F.col("doc_id") < 20
    scored = language_model.score_corpus(
        corpus(spark, texts), F.lit(True), tunes=tuning_filter
    )
    held_out = [
        (texts[i], ReferenceLanguageModel(texts[:i] + texts[i + 1 :]))
        for i in range(20)
    ]
    grid = np.linspace(0.001, 0.999, 999)
    for order in (1, 2, 3):
        log_likelihoods = {}
        for text, reference in held_out:
            for ngram in extract_ngrams(text, order):
                estimate, bucket = reference.estimate(ngram)
                lower_order_prob = reference.probability(
                    ngram[1:], scored.weights, scored.training.vocabulary
                )
                log_likelihoods.setdefault(bucket, np.log(grid * (1 - grid)) / 2)
                log_likelihoods[bucket] += np.log(
                    grid * estimate + (1 - grid) * lower_order_prob
                )
        for bucket, log_likelihood in log_likelihoods.items():
            best_weight = grid[log_likelihood.argmax()] if bucket else 0
            assert scored.weights[order - 1][bucket] == pytest.approx(
                best_weight, abs=0.005
            )


def test_held_out_likelihood_exceeds_unigram_baseline(spark):
    scores = collect_dicts(
        queries.language_model_scores(spark, get_snapshot_path("sf0.01")).filter(
            "held_out"
        )
    )
    assert sum(row["score"] for row in scores) > 0.95 * sum(
        row["base_score"] for row in scores
    )


def test_scores_null_and_duplicate_rows_without_training_data(spark):
    documents = corpus(spark, [(None, "a b"), (1, None), (1, None)])
    scored = language_model.score_corpus(documents, F.col("lang") == "en", order=2)
    actual = sorted(
        map(tuple, scored.scores.select("n_tokens", "trained", "score").collect())
    )
    assert actual == [(1, False, 0), (1, False, 0), (3, False, 0)]


def test_empty_input_returns_no_scores(spark):
    scored = language_model.score_corpus(corpus(spark, []), F.lit(True), order=2)
    assert scored.scores.collect() == []
