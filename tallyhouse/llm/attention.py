"""A quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded, a gated
attention layer learns a weight for each encoding, and their weighted sum is scored. A single bad
passage can therefore determine a long document's score, and the attention weights identify it.

Spark samples and featurizes a bounded training set and scores all documents; the small network is
trained on the driver.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from tallyhouse.llm.columns import id_and_text
from tallyhouse.llm.tables import materialize
from tallyhouse.sources.files import Folder

# Passage feature layout: summary statistics, byte frequencies, then hashed word frequencies.
_STATISTICS, _BYTES, _WORD_BUCKETS = 9, 256, 256
FEATURES = _STATISTICS + _BYTES + _WORD_BUCKETS
_MODEL_FILE = "attention_model.json"


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. ``max_documents`` and ``max_passages`` cap the sample size."""

    passage_words: int = 100
    max_documents: int = 10_000
    max_passages: int = 50_000
    hidden_units: int = 32
    attention_units: int = 16
    steps: int = 1500
    batch_documents: int = 64
    learning_rate: float = 0.005
    weight_decay: float = 3e-4
    seed: int = 0


class Activations(NamedTuple):
    """Forward pass outputs: per-passage activations followed by per-bag activations."""

    inputs: np.ndarray
    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    summaries: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Network weights and input standardization parameters."""

    passage_words: int
    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, bag_offsets: np.ndarray) -> Activations:
        """Run the forward pass. Each bag in ``bag_offsets`` must have at least one passage."""
        weights = self.weights
        bag_idx = offsets_to_row_indices(bag_offsets)
        inputs = (features - self.centre) / self.scale
        encodings = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        signals = np.tanh(encodings @ weights["signal"])
        gates = _sigmoid(encodings @ weights["gate"])
        logits = (signals * gates) @ weights["attention"]
        attention = np.exp(
            logits - np.maximum.reduceat(logits, bag_offsets[:-1])[bag_idx]
        )
        attention /= row_sums(attention, bag_offsets)[bag_idx]
        summaries = np.add.reduceat(attention[:, None] * encodings, bag_offsets[:-1])
        scores = _sigmoid(summaries @ weights["output"] + weights["output_bias"])
        return Activations(
            inputs, encodings, signals, gates, attention, summaries, scores
        )

    def gradients(
        self, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean bag cross-entropy with respect to each weight."""
        weights = self.weights
        bag_idx = offsets_to_row_indices(bag_offsets)
        activations = self.forward(features, bag_offsets)
        inputs, encodings, signals, gates, attention, summaries, scores = activations
        errors = (scores - labels) / len(labels)
        grad_summary = np.outer(errors[bag_idx] * attention, weights["output"])
        grad_logit = (grad_summary * (encodings - summaries[bag_idx])).sum(axis=1)
        grad_product = np.outer(grad_logit, weights["attention"])
        grad_signal = grad_product * gates * (1 - signals**2)
        grad_gate = grad_product * signals * gates * (1 - gates)
        grad_encoding = (
            grad_summary
            + grad_signal @ weights["signal"].T
            + grad_gate @ weights["gate"].T
        )
        grad_encoding *= 1 - encodings**2
        return {
            "encoder": inputs.T @ grad_encoding,
            "encoder_bias": grad_encoding.sum(axis=0),
            "signal": encodings.T @ grad_signal,
            "gate": encodings.T @ grad_gate,
            "attention": (signals * gates).T @ grad_logit,
            "output": summaries.T @ errors,
            "output_bias": errors.sum(keepdims=True),
        }


def train_attention_model(
    documents: DataFrame,
    labels: DataFrame,
    training: Training = Training(),
    *,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> AttentionModel:
    """Train a model on a seeded sample of the documents labelled 0 or 1 in ``labels``.

    Whole documents are sampled in id hash order, up to the limits in ``training``. Null ids and
    other label values are ignored, and multiple labels for the same id are averaged.
    If no document is labelled, the model scores everything 0.5.
    """
    label = F.col(label_column).cast("double")
    labels_by_id = labels.filter(label.isin(0, 1)).groupBy(
        F.col(id_column).cast("long").alias("doc_id")
    )
    texts_df = documents.select(*id_and_text(id_column, text_column))
    labelled_df = labels_by_id.agg(F.avg(label).alias("label")).join(
        texts_df, "doc_id", "left_semi"
    )
    hashed_df = labelled_df.withColumn(
        "draw", F.xxhash64("doc_id", F.lit(training.seed))
    )
    sample_df = F.broadcast(
        materialize(hashed_df.orderBy("draw").limit(training.max_documents))
    )

    def featurize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_text_size(batches, 1 << 20):
            features, bag_offsets = extract_passage_features(
                batch["text"], training.passage_words
            )
            packed = arrays.to_binary_array(
                features.astype(np.float16), bag_offsets * FEATURES
            )
            passthrough = {name: batch[name] for name in ("draw", "label")}
            yield pa.record_batch(
                {**passthrough, "passages": np.diff(bag_offsets), "features": packed}
            )

    schema = "draw long, label double, passages long, features binary"
    features_df = materialize(
        texts_df.join(sample_df, "doc_id").mapInArrow(featurize_batches, schema)
    )
    bags = _limit_total_passages(features_df, training.max_passages).toArrow()
    bags = bags.sort_by([("draw", "ascending"), ("features", "ascending")])
    features = arrays.flatten_binary_array(bags["features"], np.float16)[0].reshape(
        -1, FEATURES
    )
    return fit(
        features,
        lengths_to_offsets(bags["passages"].to_numpy()),
        bags["label"].to_numpy(),
        training,
    )


def score_documents(
    documents: DataFrame,
    model: AttentionModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of label 1) and ``attention`` in passage order.

    The score depends only on the document's full text. A null or blank text counts as one empty
    passage. Every row is scored, even if its id is null or duplicated. Other columns are ignored,
    and an empty input returns no rows.
    """

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_text_size(batches, 1 << 20):
            features, bag_offsets = extract_passage_features(
                batch["text"], model.passage_words
            )
            activations = model.forward(features, bag_offsets)
            # Round because a matrix product's low-order bits depend on a row's batch position.
            scores = activations.scores.round(10)
            attention = activations.attention.astype(np.float32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores,
                    "attention": to_list_array(attention, bag_offsets),
                }
            )

    texts_df = documents.select(*id_and_text(id_column, text_column))
    return texts_df.mapInArrow(
        score_batches, "doc_id long, score double, attention array<float>"
    )


def save_model(spark: SparkSession, model: AttentionModel, folder: str) -> None:
    """Save a model as JSON for scoring other corpora. ``folder`` must not already contain one."""
    Folder(spark, folder).write_text(
        _MODEL_FILE, json.dumps(asdict(model), default=list)
    )


def load_model(spark: SparkSession, folder: str) -> AttentionModel:
    """Load a model written by :func:`save_model`. It reproduces the original scores exactly."""
    saved = json.loads(Folder(spark, folder).read_text(_MODEL_FILE))
    centre = np.array(saved["centre"])
    scale = np.array(saved["scale"])
    weights = {name: np.array(weight) for name, weight in saved["weights"].items()}
    return AttentionModel(saved["passage_words"], centre, scale, weights)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return passage features and bag offsets.

    Each text is split evenly into passages of at most ``passage_words`` words.
    """
    words, word_offsets = arrays.split_words(texts)
    n_words = np.diff(word_offsets)
    n_passages = np.maximum(-(-n_words // passage_words), 1)
    bag_offsets = lengths_to_offsets(n_passages)
    bag_idx = offsets_to_row_indices(bag_offsets)
    total_passages = bag_offsets[-1]
    starts = (
        word_offsets[bag_idx]
        + (np.arange(total_passages) - bag_offsets[bag_idx])
        * n_words[bag_idx]
        // n_passages[bag_idx]
    )
    offsets = np.append(starts, len(words))
    passage_idx = offsets_to_row_indices(offsets)
    sizes = np.maximum(np.diff(offsets), 1)

    hashes, codes = arrays.dictionary_encode_words(pc.ascii_lower(words))
    data, byte_offsets = arrays.flatten_binary_array(words)
    n_bytes = np.diff(byte_offsets[offsets])
    byte_freqs = _normalized_histograms(
        offsets_to_row_indices(byte_offsets[offsets]), data, total_passages, _BYTES
    )
    buckets = (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    statistics = [
        np.log1p(np.diff(offsets)),
        np.log1p(n_bytes / sizes),
        *(
            row_sums(arrays.in_repeated_window(codes, offsets, n), offsets) / sizes
            for n in (1, 2)
        ),
        row_sums(arrays.in_repeated_window(codes, word_offsets, 5), offsets) / sizes,
        *(
            byte_freqs[:, list(chars.encode())].sum(axis=1)
            for chars in (ascii_uppercase, digits)
        ),
        byte_freqs[:, list(punctuation.encode())].sum(axis=1),
        byte_freqs[:, 0x80:].sum(axis=1),
    ]
    word_freqs = _normalized_histograms(
        passage_idx, buckets[codes], total_passages, _WORD_BUCKETS
    )
    return (
        np.column_stack([*statistics, np.sqrt(byte_freqs), np.sqrt(word_freqs)]),
        bag_offsets,
    )


def fit(
    features: np.ndarray,
    bag_offsets: np.ndarray,
    labels: np.ndarray,
    training: Training,
) -> AttentionModel:
    """Minimize bag cross-entropy with Adam, seeded mini-batches and linear learning rate decay."""
    rng = np.random.default_rng(training.seed)
    model = _initialize_model(features, training, rng)
    first_moments = {
        name: np.zeros_like(weight) for name, weight in model.weights.items()
    }
    second_moments = {
        name: np.zeros_like(weight) for name, weight in model.weights.items()
    }
    for step in range(1, training.steps + 1 if len(labels) else 0):
        sample_idx = rng.integers(len(labels), size=training.batch_documents)
        batch_offsets = lengths_to_offsets(
            bag_offsets[sample_idx + 1] - bag_offsets[sample_idx]
        )
        rows = (
            np.arange(batch_offsets[-1])
            + (bag_offsets[sample_idx] - batch_offsets[:-1])[
                offsets_to_row_indices(batch_offsets)
            ]
        )
        lr = training.learning_rate * (1 - (step - 1) / training.steps)
        lr *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for name, gradient in model.gradients(
            features[rows], batch_offsets, labels[sample_idx]
        ).items():
            gradient += training.weight_decay * model.weights[name]
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            model.weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return model


def _initialize_model(
    features: np.ndarray, training: Training, rng: np.random.Generator
) -> AttentionModel:
    centre = np.zeros(FEATURES)
    scale = np.ones(FEATURES)
    if len(features):
        centre = features.mean(axis=0, dtype=float)
        scale[:_STATISTICS] = np.maximum(
            features[:, :_STATISTICS].astype(float).std(axis=0), 0.05
        )
    n_hidden = training.hidden_units
    n_attention = training.attention_units
    weights = {
        "encoder": rng.normal(0, FEATURES**-0.5, (FEATURES, n_hidden)),
        "encoder_bias": np.zeros(n_hidden),
        "signal": rng.normal(0, n_hidden**-0.5, (n_hidden, n_attention)),
        "gate": rng.normal(0, n_hidden**-0.5, (n_hidden, n_attention)),
        "attention": rng.normal(0, n_attention**-0.5, n_attention),
        "output": np.zeros(n_hidden),
        "output_bias": np.zeros(1),
    }
    return AttentionModel(training.passage_words, centre, scale, weights)


def _limit_total_passages(features_df: DataFrame, max_passages: int) -> DataFrame:
    """Keep bags in ``draw`` order up to ``max_passages``, skipping draws that exceed it alone."""
    totals = (
        features_df.groupBy("draw")
        .agg(F.sum("passages").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    draws = totals["draw"].to_numpy()
    sizes = totals["size"].to_numpy()
    within_limit = sizes <= max_passages
    selected_draws = draws[within_limit][sizes[within_limit].cumsum() <= max_passages]
    selected_df = features_df.sparkSession.createDataFrame(
        pa.table({"draw": selected_draws})
    )
    return features_df.join(F.broadcast(selected_df), "draw")


def _normalized_histograms(
    rows: np.ndarray, values: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(rows * n_bins + values, minlength=n_rows * n_bins).reshape(
        n_rows, -1
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
