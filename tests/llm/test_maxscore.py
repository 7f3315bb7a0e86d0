"""Tests for exact top-k search with MaxScore."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import maxscore

VECTOR_SCHEMA = (
    "id long, terms array<long>, weights array<long>, score string, shard string"
)


def generate_sparse_vectors(seed, n_vectors, n_terms=40):
    rng, rows = random.Random(seed), []
    for vector_id in range(n_vectors):
        terms = rng.sample(range(n_terms), rng.randint(0, 8))
        rows.append(
            {
                "id": vector_id,
                "terms": terms,
                "weights": [rng.randint(-4, 9) for _ in terms],
            }
        )
    return rows


def dot_product(left, right):
    weights = dict(zip(left["terms"], left["weights"]))
    return sum(
        weights.get(term, 0) * w for term, w in zip(right["terms"], right["weights"])
    )


def search(spark, rows, queries, k, **options):
    dfs = (
        create_literal_df(spark, vectors, VECTOR_SCHEMA) for vectors in (rows, queries)
    )
    return sorted(map(tuple, maxscore.top_k(*dfs, k, **options).collect()))


@pytest.mark.parametrize("shard_rows, block_queries", [(10_000, 1000), (900, 16)])
def test_ranking_matches_brute_force_for_signed_sparse_vectors_with_ties(
    spark, shard_rows, block_queries
):
    rows = generate_sparse_vectors(1, 2500)
    queries, expected = rows[::50], []
    for query in queries:
        scored = sorted(
            (-dot_product(query, row), row["id"]) for row in rows if row is not query
        )
        expected += [
            (query["id"], rank, row_id, -score)
            for rank, (score, row_id) in enumerate(scored[:5], 1)
        ]
    options = {"shard_rows": shard_rows, "block_queries": block_queries}
    assert search(spark, rows, queries, 5, skip_own_row=True, **options) == expected


def test_frequent_low_weight_term_postings_are_probed_not_scanned():
    rows = [{"id": n, "terms": [0], "weights": [1 + n % 3]} for n in range(5000)]
    rows += [
        {"id": 5000 + n, "terms": [1, 0][:n], "weights": [50, 2][:n]} for n in (1, 2)
    ]
    segment = maxscore.Segment(pa.Table.from_pylist(rows))
    ids, scores = segment.search(np.array([0, 1, 7]), np.array([1, 1, 1]), threshold=51)
    assert (ids.tolist(), scores.tolist(), segment.postings_read) == ([5002], [52], 4)


def test_raises_when_score_overflows_long():
    segment = maxscore.Segment(
        pa.table({"id": [1], "terms": [[0]], "weights": [[2**40]]})
    )
    with pytest.raises(OverflowError):
        segment.search(np.array([0]), np.array([2**40]), threshold=0)


def test_skips_invalid_vectors_and_counts_duplicates_once(spark):
    vectors = [
        [1.0, -0.001],
        [0.5, 0.5],
        [0.5, 0.5],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [],
    ]
    rows = [{"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors)]
    rows += [
        rows[1],
        {"vec_id": None, "embedding": [9.0]},
        {"vec_id": 2, "embedding": [-1.0]},
    ]
    embeddings_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<float>, id string, terms string"
    )
    quantised_df = maxscore.quantise(embeddings_df, "vec_id", "embedding")
    actual = maxscore.top_k(
        quantised_df, quantised_df.filter("id = 0"), 5, skip_own_row=True
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 1, 255 * 128),
        (0, 2, 2, 255 * 128),
        (0, 3, 7, 0),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    assert (
        search(spark, [], generate_sparse_vectors(1, 3), 2)
        == search(spark, generate_sparse_vectors(1, 3), [], 2)
        == []
    )
