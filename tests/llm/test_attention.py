"""Tests for the multiple-instance quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import attention, queries
from tallyhouse.llm.attention import Training
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_text,
    collect_dicts,
    read_snapshot_rows,
)
from tests.support import get_snapshot_path


def bag(seed):
    """Generate an eight-passage document. Odd seeds get one synthetic ad at a varying position."""
    passages = [generate_text(100 * seed + i, 100) for i in range(8)]
    if seed % 2:
        passages[seed // 2 % 8] = " ".join(
            f"{word} BUY!!" for word in generate_text(seed, 50).split()
        )
    return " ".join(passages)


def make_labeled_df(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return create_literal_df(
        spark, rows, "doc_id long, quality int, label string, text string"
    )


def test_gradients_match_finite_differences():
    features, bags = attention.extract_passage_features(
        pa.array([bag(0), "", bag(1)]), 100
    )
    labels = np.array([1.0, 1.0, 0.0])
    model = attention.fit(features, bags, labels, Training(steps=5, learning_rate=0.05))

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.forward(features, bags).scores)).mean()

    for name, gradient in model.gradients(features, bags, labels).items():
        step = 1e-6 * np.random.default_rng(0).normal(size=gradient.shape)
        model.weights[name] += step
        loss_plus = compute_loss()
        model.weights[name] -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-15
        )
        model.weights[name] += step


def test_attention_locates_bad_passage_using_only_document_labels(spark):
    documents = corpus(spark, map(bag, range(160)))
    model = attention.train_attention_model(
        documents, make_labeled_df(spark, ((n, 1 - n % 2) for n in range(120)))
    )
    for row in collect_dicts(
        attention.score_documents(documents.filter("doc_id >= 120"), model)
    ):
        is_bad = row["doc_id"] % 2 == 1
        assert (row["score"] < 0.5) == is_bad and sum(
            row["attention"]
        ) == pytest.approx(1)
        assert not is_bad or np.argmax(row["attention"]) == row["doc_id"] // 2 % 8


def test_held_out_recall_is_high_for_both_classes(spark):
    scores = collect_by_doc_id(
        queries.quality_scores(spark, get_snapshot_path("sf0.01"))
    )
    assert len(scores) == len(read_snapshot_rows("documents"))
    for quality in (0, 1):
        rows = [
            scores[row["doc_id"]]
            for row in read_snapshot_rows("labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean([row["predicted"] == quality for row in rows if row["held_out"]])
            >= 0.9
        )


def test_training_sample_respects_limits_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    samples = []
    monkeypatch.setattr(attention, "fit", lambda features, *_: samples.append(features))
    labels = make_labeled_df(spark, ((n, n % 2) for n in range(50)))
    texts = [*map(bag, range(30))]
    for partitions, limits in ((1, {"max_documents": 6}), (5, {"max_passages": 50})):
        attention.train_attention_model(
            corpus(spark, texts, partitions), labels, Training(**limits)
        )
    assert len(samples[0]) == 48 and np.array_equal(*samples)


def test_edge_case_scores_depend_only_on_text(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, EDGE_CASE_TEXTS[4], "xx", "other"),
        (4, EDGE_CASE_TEXTS[4]),
    ]
    labels = make_labeled_df(
        spark, [(0, 0), (3, 1), (3, 0), (4, None), (None, 1), (9, 1), (77, 0)]
    )
    documents = corpus(spark, rows)
    model = attention.train_attention_model(documents, labels, Training(steps=20))
    scored = collect_dicts(attention.score_documents(documents, model))
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    assert len({row["score"] for row in scored if row["doc_id"] in (4, None)}) == 1
    assert max(len(row["attention"]) for row in scored) == 300


def test_saved_model_reproduces_scores_and_cannot_be_overwritten(spark, tmp_path):
    features, bags = attention.extract_passage_features(pa.array([bag(0), bag(1)]), 40)
    model = attention.fit(
        features, bags, np.array([1.0, 0.0]), Training(passage_words=40, steps=9)
    )
    attention.save_model(spark, model, str(tmp_path / "model"))
    loaded = attention.load_model(spark, str(tmp_path / "model"))
    documents = corpus(spark, map(bag, range(4)))
    expected, actual = (
        collect_by_doc_id(attention.score_documents(documents, m))
        for m in (model, loaded)
    )
    assert expected == actual and len({row["score"] for row in expected.values()}) == 4
    with pytest.raises(FileExistsError):
        attention.save_model(spark, model, str(tmp_path / "model"))


def test_score_is_one_half_without_labels(spark):
    model = attention.train_attention_model(
        corpus(spark, []), make_labeled_df(spark, [])
    )
    assert attention.score_documents(corpus(spark, ["a"]), model).first().score == 0.5
    assert attention.score_documents(corpus(spark, []), model).collect() == []
