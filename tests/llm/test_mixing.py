"""Tests for sampling sources to their target sizes in a data mix."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    collect_dicts,
    read_snapshot_rows,
    words,
)
from tests.support import get_snapshot_path


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def find_closest_sum(sizes, budget):
    reachable = 1
    for size in sizes:
        reachable |= reachable << int(size)
    subset_sums = [
        total for total, bit in enumerate(reversed(f"{reachable:b}")) if bit == "1"
    ]
    return min(subset_sums, key=lambda total: abs(total - budget))


def assert_best_fit(mix_rows, documents):
    sizes = Counter()
    for text, source in documents:
        sizes[source] += len(words(text))
    assert Counter(row["size"] for row in mix_rows) == Counter(
        len(words(text)) for text, _ in documents
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in mix_rows if row["source"] == source]
        full_passes, remainder = divmod(
            round(source_rows[0]["target"]), sizes[source] or 1
        )
        optimal_size = full_passes * sizes[source] + find_closest_sum(
            [row["size"] for row in source_rows], remainder
        )
        assert sum(row["taken"] for row in source_rows) == optimal_size
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] in (0, row["size"], 2 * row["size"])


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.dictionaries(st.integers(1, 900), st.integers(1, 9), min_size=1),
    st.floats(0, 0.999),
)
def test_knapsack_finds_closest_sum(histogram, budget_fraction):
    sizes, counts = np.array(list(histogram.items())).T
    budget = int(budget_fraction * (sizes @ counts))
    selected_counts = mixing.fit_budget(sizes, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert selected_counts @ sizes == find_closest_sum(np.repeat(sizes, counts), budget)


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(1, 20_001)
    counts = 10**12 // sizes**2
    selected_counts = mixing.fit_budget(sizes, counts, sizes @ counts // 3)
    assert selected_counts @ sizes == sizes @ counts // 3
    assert np.abs(selected_counts / counts - 1 / 3).max() < 0.01


def test_snapshot_mix_is_best_fit_for_source_targets(spark):
    mix_rows = collect_dicts(queries.source_mix(spark, get_snapshot_path("sf0.01")))
    assert_best_fit(
        mix_rows,
        [(row["text"], row["source"]) for row in read_snapshot_rows("documents")],
    )


def test_edge_case_rows_are_mixed_and_repeated_by_copy_count(spark):
    sources = ["b", None, "B", "￿", "🙂", "", "a"]
    rows = [(n, text, None, sources[n % 7]) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "x y", None, "b")] * 3 + [
        (50, generate_text(n, 9), None, "B") for n in range(5)
    ]
    documents = corpus(spark, [*rows, (60, None, None, "without words")])
    mix_df = queries.standard_mix(documents)
    mix_rows = collect_dicts(mix_df)
    assert_best_fit(
        mix_rows, [(row["text"], row["source"]) for row in collect_dicts(documents)]
    )
    repeated_df = mixing.repeat_documents(documents, mix_df)
    assert repeated_df.dtypes == documents.dtypes
    expected = Counter(row["doc_id"] for row in mix_rows for _ in range(row["copies"]))
    assert Counter(row["doc_id"] for row in collect_dicts(repeated_df)) == expected


def test_sampling_equal_size_documents_depends_on_seed_not_partitioning(spark):
    targets = create_literal_df(
        spark, [{"source": "hot", "target": 7007}], "source string, target long"
    )
    source_expr = "IF(id < 5, 'unlisted', 'hot') AS source"

    def sample_doc_ids(partitions, seed):
        documents = spark.range(0, 9000, 1, partitions).selectExpr(
            "id AS doc_id", source_expr
        )
        mix_df = mixing.fit_to_targets(
            mixing.measure_documents(documents, F.lit(7)), targets, seed
        )
        return {row["doc_id"] for row in collect_dicts(mix_df.filter("copies = 1"))}

    sampled_ids = sample_doc_ids(1, seed=0)
    assert len(sampled_ids) == 1001 and min(sampled_ids) >= 5
    assert sampled_ids == sample_doc_ids(7, seed=0) != sample_doc_ids(7, seed=1)


def test_empty_input_returns_no_rows(spark):
    assert queries.standard_mix(corpus(spark, [])).collect() == []
