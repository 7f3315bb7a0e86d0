"""Tests for fuzzy document and line deduplication against a brute-force all-pairs reference."""

import random
from collections import Counter

import pytest

from tallyhouse.llm import line_dedup, near_dedup, pooling, queries, verification
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    cluster_by_brute_force,
    corpus,
    split_lowercase_words,
    generate_text,
    collect_dicts,
    build_shingles,
    read_snapshot_rows,
    words,
)
from tests.support import get_snapshot_path


def mutate_text(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def assert_clusters_match_brute_force(clusters_df, texts, width, threshold):
    shingles = {
        doc_id: build_shingles(split_lowercase_words(text), width)
        for doc_id, text in texts.items()
    }
    roots = cluster_by_brute_force(shingles, threshold)
    expected = [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]
    assert sorted(map(tuple, clusters_df.collect())) == sorted(expected)


def reference_deduplicate_lines(texts):
    lines = {
        (doc_id, line_index): line
        for doc_id, text in texts.items()
        for line_index, line in enumerate((text or "").split("\n"))
    }
    shingles = {
        line_key: build_shingles(" ".join(words(line.lower())), 5)
        for line_key, line in lines.items()
    }
    retained_lines = {doc_id: [] for doc_id in texts}
    for line_key, root in cluster_by_brute_force(shingles, "0.8").items():
        retained_lines[line_key[0]] += [lines[line_key]] * (line_key == root)
    return {
        doc_id: text and "\n".join(retained_lines[doc_id])
        for doc_id, text in texts.items()
    }


def test_snapshot_clusters_match_brute_force(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_snapshot_rows("documents", "sf0.001")
    }
    clusters_df = queries.near_duplicates(spark, get_snapshot_path("sf0.001"))
    assert_clusters_match_brute_force(clusters_df, texts, 3, "0.85")


def test_clusters_edge_cases_transitive_matches_and_pairs_at_threshold(spark):
    tokens = [f"w{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        "ONE",
        "one two",
        mutate_text(EDGE_CASE_TEXTS[-1], 1, 300),
    ]
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 200, 6)]
    texts += [" ".join(tokens[300:end]) for end in (319, 322)]
    texts += [" ".join(tokens[350:end]) for end in (368, 371)]
    ids = [
        -(2**63),
        2**63 - 1,
        *random.Random(2).sample(range(-99, 99), len(texts) - 2),
    ][::-1]
    documents = corpus(spark, zip(ids, texts))
    clusters_df = near_dedup.cluster_near_duplicates(
        documents, shingle_words=3, threshold=0.85
    )
    assert_clusters_match_brute_force(clusters_df, dict(zip(ids, texts)), 3, "0.85")


def test_finds_all_matches_in_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_WEIGHT", 20_000)
    monkeypatch.setattr(pooling, "KEYS_PER_SHARD", 1000)
    base_text = generate_text(1, 120)
    passage = generate_text(2, 100)
    rng = random.Random(3)
    texts = [mutate_text(base_text, seed, seed % 4) for seed in range(150)]
    texts += [
        f"{passage} {generate_text(seed // 2, 3 + seed // 3)}"
        for seed in range(10, 130)
    ]
    # Variants built from shared edits are sparsely connected, so most lie outside the main component.
    base_words = generate_text(4, 120).split()
    for _ in range(120):
        positions = rng.sample(range(5, 120, 9), 4)
        texts.append(
            " ".join(
                "other" if i in positions else word for i, word in enumerate(base_words)
            )
        )
    rng.shuffle(texts)
    clusters_df = near_dedup.cluster_near_duplicates(corpus(spark, texts))
    assert_clusters_match_brute_force(clusters_df, dict(enumerate(texts)), 5, "0.8")


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_WEIGHT", 20_000)
    monkeypatch.setattr(
        verification, "_meetings", lambda _: pytest.fail("all blocks had to meet")
    )
    texts = [
        f"{generate_text(1, 100)} {generate_text(10 + n // 2, 20)} {n}"
        for n in range(300)
    ]
    clusters_df = near_dedup.cluster_near_duplicates(corpus(spark, texts))
    assert_clusters_match_brute_force(clusters_df, dict(enumerate(texts)), 5, "0.8")


def test_clusters_duplicates_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    texts = [
        mutate_text(generate_text(n % 3, 150), n, int(n % 11 == 10)) for n in range(90)
    ]
    clusters_df = near_dedup.cluster_near_duplicates(corpus(spark, texts, partitions=2))
    assert_clusters_match_brute_force(clusters_df, dict(enumerate(texts)), 5, "0.8")


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (5, second),
        (7, mutate_text(first, 1, 1)),
        (None, second),
    ]
    documents = corpus(spark, [*rows, (None, third), (8, None), (9, None)])
    deduplicated_df = near_dedup.drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    expected = [(5, first), (5, second), (None, third), (8, None), (9, None)]
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_dicts(deduplicated_df)
    ) == Counter(expected)


def test_snapshot_line_dedup_matches_brute_force(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_snapshot_rows("documents", "sf0.001")
    }
    actual = collect_by_doc_id(
        queries.deduplicated_lines(spark, get_snapshot_path("sf0.001"))
    )
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == reference_deduplicate_lines(texts)
    for doc_id, row in actual.items():
        assert (row["n_removed_lines"] > 0) == (row["text"] != texts[doc_id])


def test_removes_fuzzy_short_and_frequent_duplicate_lines_but_keeps_blank_lines(spark):
    footer = (
        "Copyright {} by the Example Company, all rights reserved, see the terms of use"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "ok\n\nOK\n ok \n\nno",
        "abcdefghijkl\nabcdefghijklmn",
        "ok",
    ]
    texts += [
        f"{generate_text(seed, 4)}\n{footer.format(1000 + seed)}" for seed in range(600)
    ]
    documents = corpus(spark, texts)
    duplicates_df = line_dedup.find_repeated_lines(documents)
    deduplicated_df = line_dedup.remove_lines(documents, duplicates_df)
    assert deduplicated_df.dtypes == documents.dtypes
    actual = {
        doc_id: row["text"]
        for doc_id, row in collect_by_doc_id(deduplicated_df).items()
    }
    assert actual == reference_deduplicate_lines(dict(enumerate(texts)))
    assert [actual[doc_id] for doc_id in (10, 11, 12)] == [
        "ok\n\n\nno",
        "abcdefghijkl",
        "",
    ]
    assert {
        row[2:4] for row in duplicates_df.filter("doc_id > 12 AND line = 1").collect()
    } == {(13, 1)}


def test_finds_all_matches_among_many_lines_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_WEIGHT", 20_000)
    texts = [
        mutate_text(generate_text(1, 100), seed, 3 + seed % 9) for seed in range(200)
    ]
    documents = corpus(spark, texts)
    actual = collect_by_doc_id(
        line_dedup.remove_lines(documents, line_dedup.find_repeated_lines(documents))
    )
    assert {n: row["text"] for n, row in actual.items()} == reference_deduplicate_lines(
        dict(enumerate(texts))
    )
    assert 20 < sum(row["text"] == "" for row in actual.values()) < 180


def test_line_dedup_handles_null_and_duplicate_ids(spark):
    rows = [(1, "a\nb\na"), (1, "a\nb\na"), (1, "c\nd\ne"), (None, "b\nf")]
    documents = corpus(spark, rows)
    deduplicated_df = line_dedup.remove_lines(
        documents, line_dedup.find_repeated_lines(documents)
    )
    assert sorted(row["text"] for row in collect_dicts(deduplicated_df)) == [
        "a\nb",
        "a\nb",
        "c\nd\ne",
        "f",
    ]


def test_empty_input_returns_no_rows(spark):
    documents = corpus(spark, [])
    assert near_dedup.drop_near_duplicates(documents).collect() == []
    assert (
        line_dedup.remove_lines(
            documents, line_dedup.find_repeated_lines(documents)
        ).collect()
        == []
    )
