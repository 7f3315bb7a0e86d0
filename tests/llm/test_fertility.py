"""Tests for the quality rules based on tokenizer fertility."""

import base64
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import fertility, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_text,
    collect_dicts,
    read_snapshot_rows,
    words,
)
from tests.support import get_snapshot_path


def reference_text_counts(text):
    text_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(text_words[i : i + 8]) for i in range(len(text_words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + n
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for n in range(8)
    }
    return {
        "n_words": len(text_words),
        "word_chars": sum(map(len, text_words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(text_words) < 20
        or 100 * len(repeated_positions) > 30 * len(text_words),
    }


def test_edge_case_metrics_match_reference(spark):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=model_path)
    evaluations = collect_by_doc_id(
        fertility.evaluate_documents(corpus(spark, EDGE_CASE_TEXTS))
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        row, pieces = evaluations[doc_id], tokenizer.encode(text or "", out_type=str)
        fallback_pieces = [
            p for p in pieces if p.startswith("<0x") and not 9 <= int(p[3:5], 16) <= 13
        ]
        assert reference_text_counts(text).items() <= row.items()
        assert row["n_pieces"] == len(pieces)
        assert row["chars_per_piece"] == pytest.approx(
            len(text or "") / max(len(pieces), 1)
        )
        assert row["byte_fallback_share"] == pytest.approx(
            len(fallback_pieces) / max(len(pieces), 1)
        )
        assert row["kept"] == (doc_id == len(EDGE_CASE_TEXTS) - 1)


def test_entropy_is_averaged_over_windows_covering_the_whole_row():
    def normalized_entropy(ids):
        probabilities = [count / len(ids) for count in Counter(ids).values()]
        return -sum(p * math.log2(p) for p in probabilities) / math.log2(len(ids))

    long_row = [1, 2, 3, 4, 4, 4, 5, 5, 6, 6]
    ids = np.array([7, *long_row, 1, 1, 2], np.int32)
    offsets = np.array([0, 1, 1, 11, 14])
    entropies = [normalized_entropy(long_row[start : start + 4]) for start in (0, 3, 6)]
    expected = [0, 0, sum(entropies) / 3, normalized_entropy([1, 1, 2])]
    assert fertility.window_entropy(ids, offsets, 4) == pytest.approx(expected)


def test_each_metric_rejects_matching_low_quality_text(spark):
    rng = random.Random(0)
    # Synthetic samples: base64 noise, a navigation menu, and prose mixed with rare symbols.
    texts_by_reason = {
        "low_chars_per_piece": " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(99)
        ),
        "low_token_entropy": generate_text(7, 300).replace(" ", " | "),
        "high_byte_fallback_share": " ".join(
            word + chr(rng.randint(0x1F700, 0x1F773))
            for word in generate_text(8, 300).split()
        ),
    }
    texts = [
        *texts_by_reason.values(),
        *(generate_text(seed, 25 + 10 * seed) for seed in range(60)),
    ]
    evaluations = collect_by_doc_id(fertility.evaluate_documents(corpus(spark, texts)))
    assert all(
        reason in evaluations[doc_id]["reasons"]
        for doc_id, reason in enumerate(texts_by_reason)
    )
    assert sorted(doc_id for doc_id, row in evaluations.items() if not row["kept"]) == [
        0,
        1,
        2,
    ]


def test_thresholds_are_per_language_and_script_and_ignore_duplicates(spark):
    def generate_in_alphabet(seed, alphabet):
        return generate_text(seed, 150).translate(
            str.maketrans("theronaidsulybwg", alphabet)
        )

    rows = [(n, generate_text(n, 150), "en") for n in range(20)]
    rows += [
        (100 + n, generate_in_alphabet(n, "тхеронаидсулыбвг"), None) for n in range(5)
    ]
    rows += [
        (150 + n, generate_in_alphabet(n, "కఖగఘచఛజఝటఠడఢణతథద"), None) for n in range(5)
    ]
    rows += [
        (300 + n, generate_in_alphabet(n, "0123456789012345"), None) for n in range(5)
    ]
    rows += [
        (200 + n, generate_text(99, 150).replace(" ", " | "), "en") for n in range(50)
    ]
    evaluations = collect_by_doc_id(fertility.evaluate_documents(corpus(spark, rows)))
    assert all(row["kept"] == (doc_id < 200) for doc_id, row in evaluations.items())
    scripts = [evaluations[doc_id]["script"] for doc_id in (0, 100, 150, 300)]
    assert scripts == ["Latin", "Cyrillic", "Indic", "None"]


def test_filter_agrees_with_quality_labels(spark):
    evaluations = collect_by_doc_id(
        queries.fertility_evaluations(spark, get_snapshot_path("sf0.01"))
    )
    for document in read_snapshot_rows("documents"):
        assert (
            reference_text_counts(document["text"]).items()
            <= evaluations[document["doc_id"]].items()
        )
    labeled_rows = [
        (row["quality"], evaluations[row["doc_id"]])
        for row in read_snapshot_rows("labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labeled_rows
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_filters_rows_with_null_and_duplicate_ids_by_their_own_text(spark):
    valid_text = generate_text(1, 80)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, "short"),
        (None, valid_text),
        (None, None),
        (2, ""),
    ]
    documents = corpus(spark, rows)
    accepted_df = fertility.filter_accepted_documents(documents)
    assert accepted_df.dtypes == documents.dtypes
    actual = Counter((row["doc_id"], row["text"]) for row in collect_dicts(accepted_df))
    assert actual == {(1, valid_text): 2, (None, valid_text): 1}


def test_empty_input_returns_no_rows(spark):
    assert fertility.filter_accepted_documents(corpus(spark, [])).collect() == []
