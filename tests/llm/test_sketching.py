"""Tests for shingling, fast similarity sketches and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import components, sketching
from tallyhouse.llm.arrays import lengths_to_offsets, splitmix64
from tallyhouse.llm.line_dedup import LINE_BANDING
from tallyhouse.llm.near_dedup import DOCUMENT_BANDING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    split_lowercase_words,
    build_shingles,
)


def generate_overlapping_pairs(num_pairs, num_shared, num_unique):
    """Generate pairs of overlapping sets, with no elements shared between different pairs."""
    elements = splitmix64(np.arange(num_pairs * (num_shared + 2 * num_unique))).reshape(
        num_pairs, -1
    )
    offsets = lengths_to_offsets(np.full(num_pairs, num_shared + num_unique))
    return (elements[:, num_unique:].ravel(), offsets), (
        elements[:, :-num_unique].ravel(),
        offsets,
    )


def test_word_shingle_counts_match_python_reference():
    _, offsets = sketching.word_shingles(
        pa.array([text or "" for text in EDGE_CASE_TEXTS]), 3
    )
    assert np.diff(offsets).tolist() == [
        len(build_shingles(split_lowercase_words(text), 3)) for text in EDGE_CASE_TEXTS
    ]


def test_sketch_with_early_stopping_matches_full_computation():
    size, lengths = 16, [1, 0, 2, 5, 300]
    hashes = splitmix64(np.arange(sum(lengths)))
    offsets = lengths_to_offsets(lengths)
    factors = [int(factor) | 1 for factor in splitmix64(np.arange(2 * size))]
    for row, sketch in enumerate(
        sketching.fast_sketch((hashes, offsets), size).tolist()
    ):
        expected = [2**32 - 1] * size
        for round_index, factor in enumerate(factors):
            for element in hashes[offsets[row] : offsets[row + 1]].tolist():
                value = element * factor % 2**32
                bucket = (
                    (value >> 11) * size >> 21
                    if round_index < size
                    else round_index - size
                )
                expected[bucket] = min(
                    expected[bucket], round_index << 20 | value % 2**20
                )
        assert sketch == expected and (2**32 - 1 in sketch) == (lengths[row] == 0)


@pytest.mark.parametrize("common, own", [(1, 1), (8, 1), (300, 150)])
def test_sketch_estimates_jaccard_with_no_more_variance_than_minhash(common, own):
    pairs = generate_overlapping_pairs(1500, common, own)
    left, right = (sketching.fast_sketch(side, 128) for side in pairs)
    estimates = (left == right).mean(axis=1)
    similarity = common / (common + 2 * own)
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.var() <= similarity * (1 - similarity) / 128


@pytest.mark.parametrize("banding", [LINE_BANDING, DOCUMENT_BANDING])
@pytest.mark.parametrize("own", [1, 8, 100])
def test_lsh_banding_has_high_recall_at_similarity_threshold(banding, own):
    left, right = map(banding.keys, generate_overlapping_pairs(2000, 8 * own, own))
    assert banding.recall(0.8) > 0.999 and (left == right).any(axis=1).mean() >= 0.998


def test_connected_components_handles_chains_and_stars_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 200)
    nodes = random.Random(1).sample(range(10_000), 1500)
    edges = [
        *zip(nodes[:600], nodes[1:601]),
        *((nodes[700], node) for node in nodes[700:1200]),
    ]
    edges += [*zip(nodes[1200::2], nodes[1201::2]), *edges[:20]]
    edges_df = create_literal_df(
        spark, [dict(zip("ab", edge)) for edge in edges], "a long, b long"
    )
    expected = [
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert sorted(
        map(tuple, components.connected_components(edges_df).collect())
    ) == sorted(expected)
