"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    reference_encode,
    generate_text,
    collect_dicts,
    words,
)


def test_each_stage_transforms_previous_stage_output(spark):
    footer = "Subscribe to newsletter {} today, it costs you nothing at all"
    texts = [
        f"{generate_text(seed, 40 + seed)}\n{footer.format(seed % 2)}"
        for seed in range(10, 70)
    ]
    lines = [generate_text(seed, 50) for seed in range(100, 108)]
    texts += [" ".join(lines), "\n".join(lines)]
    texts += [
        texts[3],
        generate_text(6, 300).replace(" ", " | "),
        *EDGE_CASE_TEXTS[:-1],
    ]
    rows = [(n, text, "en", [None, "a", "b"][n % 3], 0) for n, text in enumerate(texts)]
    current_df = input_df = corpus(
        spark, [*rows, rows[7], (None, generate_text(7, 50))]
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == input_df.dtypes
        current_df = materialize(stage(spark, current_df, "unused"))
        results.append(collect_dicts(current_df))
    filtered, line_deduped, near_deduped, mixed, packed = (
        Counter(row["doc_id"] for row in rows) for rows in results
    )

    assert filtered == Counter([*range(63), 7, None])
    assert line_deduped == filtered - Counter([62])
    assert [row["doc_id"] for row in results[1] if "newsletter" in row["text"]] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in results[1])
    assert near_deduped == Counter([*range(61), None])
    words_before, words_after = (
        sum(len(words(row["text"])) for row in rows) for rows in results[2:4]
    )
    assert set(mixed.values()) == {1, 2} and abs(words_after - 1.5 * words_before) <= 2
    assert packed.keys() == mixed.keys()
    expected_tokens = sum(len(reference_encode(row["text"])) + 1 for row in results[3])
    assert sum(row["length"] for row in results[4]) == expected_tokens


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
