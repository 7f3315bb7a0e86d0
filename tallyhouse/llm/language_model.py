"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P(word | context) = w * count(context, word) / count(context)
                        + (1 - w) * P(word | shorter context)

The base case is the uniform distribution over the vocabulary plus one unknown token. The weight
``w`` depends on the order and on the context's frequency bucket: 1, 2-3, 4-7 and so on. Weights are
learned from the lowest order up, by expectation-maximisation on held-out documents: a subset of the
training documents, each predicted from leave-one-out counts.

Every n-gram in the training texts is counted by its 64-bit hash, without pruning. The counts stay
distributed, and only bounded-size histograms are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Batches, to_list_array, lengths_to_offsets, row_sums
from tallyhouse.llm.columns import id_and_text
from tallyhouse.llm.pooling import (
    get_block_array,
    aggregate_across_blocks,
    get_merged_values,
    map_blocks_with_aggregates,
    iter_single_row_batches,
    store_blocks,
)
from tallyhouse.llm.tables import materialize

_START, _END = np.uint64(1), np.uint64(2)
_BLOCK_BYTES = 3 << 20
# Scoring shuffles both tokens and counts, so each pass processes only a subset of the blocks.
_SCORING_PASSES = 2
_BUCKETS = 64
# Held-out tokens are binned by log2 likelihood ratio (higher over lower order) in steps of 1/64.
_STEPS_PER_BIT = 64

_BLOCK_SCHEMA = (
    "tunes boolean, n_tokens long, train_tokens long, train_documents long, doc_ids array<long>, "
    "trains array<boolean>, lengths array<long>, vocabulary array<long>, tokens array<int>"
)
_SCORES_SCHEMA = (
    "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double"
)


@dataclass(frozen=True)
class TrainingSize:
    """Token count, document count and vocabulary size of the training set."""

    tokens: int
    documents: int
    vocabulary: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and the interpolation weights by order (from 1) and frequency bucket."""

    scores: DataFrame
    weights: list[np.ndarray]
    training: TrainingSize


def score_corpus(
    documents: DataFrame,
    trains: Column,
    *,
    order: int = 3,
    tunes: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ScoredCorpus:
    """Train on the documents matching ``trains``, then score all documents.

    Training documents matching ``tunes`` are used to fit the weights; the default is a 10% sample
    by id hash. Tokens are a text's words, ASCII-lowercased, followed by one end token.

    The scores have ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``unigram_score`` (an add-one baseline), ``score`` (both log10 probabilities
    of the whole text) and ``perplexity``.

    A null or empty text has only the end token, and a null condition is treated as false. Every
    row is counted and scored, even with a null or duplicate id. Without training rows every score
    is 0. Other columns are ignored, and empty input produces no scores.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    tunes = F.xxhash64(id_column) % 10 == 0 if tunes is None else tunes
    texts = documents.select(
        *id_and_text(id_column, text_column),
        trains.eqNullSafe(True).alias("trains"),
        (trains & tunes).eqNullSafe(True).alias("tunes"),
    )
    blocks = store_blocks(texts.mapInArrow(_build_token_blocks, _BLOCK_SCHEMA))
    totals = blocks.groupBy().sum("n_tokens", "train_tokens", "train_documents").first()
    n_tokens, train_tokens, train_documents = (total or 0 for total in totals)
    # The highest order has the largest shuffle, so run it first, while disk usage is still low.
    counts_by_order = {
        n: materialize(
            aggregate_across_blocks(
                blocks, partial(_count_ngrams, order=n), {"counts": "sum"}, n_tokens
            )
        )
        for n in range(order, 0, -1)
    }
    vocab_size = counts_by_order[1].groupBy().sum("counted_keys").first()[0] or 0
    training = TrainingSize(train_tokens, train_documents, vocab_size)
    counts = union_all(
        df.withColumn("order", F.lit(n)) for n, df in counts_by_order.items()
    )
    weights = _learn_weights(blocks, counts, training, order)

    def score(block: pa.Table, aggregates: pa.Table) -> pa.Table:
        return _score_block(block, aggregates, training, weights)

    pass_filters = (
        F.pmod(F.xxhash64("block"), _SCORING_PASSES) == n
        for n in range(_SCORING_PASSES)
    )
    scores = union_all(
        materialize(
            map_blocks_with_aggregates(
                blocks.where(in_pass), counts.where(in_pass), score, _SCORES_SCHEMA
            )
        )
        for in_pass in pass_filters
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return ScoredCorpus(scores.withColumn("perplexity", perplexity), weights, training)


def maximise_likelihood(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's higher-order interpolation weight by expectation-maximisation.

    ``token_counts[i]`` held-out tokens in ``buckets[i]`` are ``ratios[i]`` times as likely under
    the higher order as under the lower. Each side gets a pseudocount of 0.5, so that no text has
    probability 0. Bucket 0 holds unseen contexts, which have no estimate and so get weight 0.
    """
    totals = np.bincount(buckets, token_counts, _BUCKETS) + 1.0
    weights = np.full(_BUCKETS, 0.5)
    for _ in range(1000):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = (
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        )
        weights, prev_weights = (
            np.bincount(buckets, expected_counts, _BUCKETS) + 0.5
        ) / totals, weights
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    weights[0] = 0
    return weights


def _build_token_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_text_size(batches, _BLOCK_BYTES):
        for tunes in pc.unique(batch["tunes"]).to_pylist():
            rows = batch.filter(pc.equal(batch["tunes"], tunes))
            words, offsets = arrays.split_words(pc.ascii_lower(rows["text"]))
            hashes, codes = arrays.dictionary_encode_words(words)
            lengths = np.diff(offsets) + 1
            train_mask = rows["trains"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "tunes": [tunes],
                    "n_tokens": [lengths.sum()],
                    "train_tokens": [lengths[train_mask].sum()],
                    "train_documents": [train_mask.sum()],
                    "doc_ids": to_list_array(rows["doc_id"]),
                    "trains": to_list_array(train_mask),
                    "lengths": to_list_array(lengths),
                    "vocabulary": to_list_array(np.append(hashes, _END)),
                    "tokens": to_list_array(np.insert(codes, offsets[1:], len(hashes))),
                }
            )


def _lag_within_documents(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(lengths)[:-1]] = fill_value
    return shifted


def _ngram_hashes(block: pa.Table, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token, left-padding each document with start tokens."""
    lengths = get_block_array(block, "lengths")
    keys = token_hashes = get_block_array(block, "vocabulary").view(np.uint64)[
        get_block_array(block, "tokens")
    ]
    for _ in range(1, order):
        keys = (
            arrays.splitmix64(_lag_within_documents(keys, lengths, _START))
            + token_hashes
        )
    return keys


def _count_ngrams(
    block: pa.RecordBatch, order: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    ngrams = _ngram_hashes(block, order)
    keys, counts = np.unique(ngrams, return_counts=True)
    non_train_mask = np.repeat(
        ~get_block_array(block, "trains"), get_block_array(block, "lengths")
    )
    non_train_keys, non_train_counts = np.unique(
        ngrams[non_train_mask], return_counts=True
    )
    counts[keys.searchsorted(non_train_keys)] -= non_train_counts
    return keys, {"counts": counts}


def _lookup_ngram_counts(
    block: pa.Table, aggregates: pa.Table, order: int
) -> np.ndarray:
    """Return the training set count of the n-gram ending at each token."""
    _, inverse_indices = np.unique(_ngram_hashes(block, order), return_inverse=True)
    return get_merged_values(
        aggregates.filter(pc.equal(aggregates["order"], order)), "counts"
    )[inverse_indices]


def _leave_one_out_counts(
    block: pa.Table, aggregates: pa.Table, order: int
) -> pa.Table:
    """Return each token's n-gram counts for all orders, excluding those from its own document."""
    doc_hashes = arrays.splitmix64(
        arrays.offsets_to_row_indices(
            lengths_to_offsets(get_block_array(block, "lengths"))
        )
    )
    counts = []
    for n in range(1, order + 1):
        codes, _ = pd.factorize(_ngram_hashes(block, n) ^ doc_hashes)
        counts.append(
            _lookup_ngram_counts(block, aggregates, n) - np.bincount(codes)[codes]
        )
    return pa.table(
        {"lengths": block["lengths"], "counts": to_list_array(np.concatenate(counts))}
    )


def _mle_estimates(
    counts: Sequence[np.ndarray],
    lengths: np.ndarray,
    n_tokens: np.ndarray | int,
    n_documents: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-token maximum-likelihood estimates and context frequency buckets for each order.

    Every word is followed by a token, so a context's count equals its lower-order n-gram count.
    """
    yield counts[0] / np.maximum(n_tokens, 1), np.broadcast_to(
        np.sign(n_tokens), len(counts[0])
    )
    for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
        context_counts = _lag_within_documents(lower_order_counts, lengths, n_documents)
        yield ngram_counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]


def _interpolate(
    estimates: Iterator[tuple[np.ndarray, np.ndarray]],
    weights: list[np.ndarray],
    vocab_size: int,
) -> np.ndarray | float:
    """Interpolate the estimates of the first ``len(weights)`` orders."""
    probability = 1 / (vocab_size + 1)
    for bucket_weights, (estimate, bucket) in zip(weights, estimates):
        weight = bucket_weights[bucket]
        probability = weight * estimate + (1 - weight) * probability
    return probability


def _learn_weights(
    blocks: DataFrame, counts: DataFrame, training: TrainingSize, order: int
) -> list[np.ndarray]:
    tuning_blocks = blocks.where("tunes")
    held_out = map_blocks_with_aggregates(
        tuning_blocks,
        counts.join(materialize(tuning_blocks.select("block")), "block", "left_semi"),
        lambda block, aggregates: _leave_one_out_counts(block, aggregates, order),
        "lengths array<long>, counts array<long>",
    )
    held_out, weights = materialize(held_out), []
    for _ in range(order):
        bin_ratios = partial(
            _likelihood_ratios, training=training, weights=list(weights)
        )
        block_histograms = held_out.mapInArrow(
            bin_ratios, "bucket long, step double, tokens long, ratios double"
        )
        histogram = (
            block_histograms.groupBy("bucket", "step").sum("tokens", "ratios").toArrow()
        )
        histogram = histogram.sort_by([("bucket", "ascending"), ("step", "ascending")])
        buckets, _, token_counts, ratio_sums = (
            column.to_numpy() for column in histogram.columns
        )
        weights.append(
            maximise_likelihood(
                buckets, (ratio_sums / token_counts).astype(np.float32), token_counts
            )
        )
    return weights


def _likelihood_ratios(
    batches: Batches, training: TrainingSize, weights: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin held-out tokens by bucket and likelihood ratio of the next order to the current model."""
    for block in iter_single_row_batches(batches):
        lengths = get_block_array(block, "lengths")
        counts = get_block_array(block, "counts").reshape(-1, lengths.sum())
        n_other_tokens = training.tokens - np.repeat(lengths, lengths)
        estimates = _mle_estimates(
            counts, lengths, n_other_tokens, training.documents - 1
        )
        lower_order_prob = _interpolate(estimates, weights, training.vocabulary)
        estimate, bucket = next(estimates)
        token_ratios = pd.DataFrame(
            {"bucket": bucket.astype(np.int64), "ratio": estimate / lower_order_prob}
        )
        with np.errstate(divide="ignore"):
            token_ratios["step"] = np.round(
                np.log2(token_ratios["ratio"]) * _STEPS_PER_BIT
            )
        histogram = token_ratios.groupby(["bucket", "step"])["ratio"].agg(
            tokens="size", ratios="sum"
        )
        yield pa.RecordBatch.from_pandas(histogram.reset_index(), preserve_index=False)


def _score_block(
    block: pa.Table,
    aggregates: pa.Table,
    training: TrainingSize,
    weights: list[np.ndarray],
) -> pa.Table:
    lengths = get_block_array(block, "lengths")
    offsets = lengths_to_offsets(lengths)
    counts = [
        _lookup_ngram_counts(block, aggregates, n) for n in range(1, len(weights) + 1)
    ]
    estimates = _mle_estimates(counts, lengths, training.tokens, training.documents)
    probability = _interpolate(estimates, weights, training.vocabulary)
    add_one_prob = (counts[0] + 1) / (training.tokens + training.vocabulary + 1)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "trained": block["trains"][0].values,
            "n_tokens": lengths,
            "n_known": row_sums(counts[0] > 0, offsets),
            "train_tokens": np.full(len(lengths), training.tokens),
            "unigram_score": row_sums(np.log10(add_one_prob), offsets),
            "score": row_sums(np.log10(probability), offsets),
        }
    )
