"""Tests for token encoding, packing and attribution, using the tokenizer library as a reference."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import attribution, packing, queries
from tallyhouse.llm.vocabularies import ByteLevelEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    reference_encode,
    collect_dicts,
    read_snapshot_rows,
)
from tests.support import get_snapshot_path

EDGE_CASE_CHARACTERS = "   \n\t'sdla1.é\x85\xa0\N{IDEOGRAPHIC SPACE}\x1c🙂"
EDGE_CASE_TEXT_STRATEGY = st.text(st.sampled_from(EDGE_CASE_CHARACTERS)) | st.text(
    st.characters(codec="utf-8")
)
SPANS = [
    ("a", 0, 5),
    ("b", 5, 6),
    ("c", 9, 10**9),
    ("inner", 12, 13),
    ("d", 4, 2),
    (None, None, 3),
]


@cache
def encoder(name):
    return ByteLevelEncoder(Path(os.environ["TOKENIZER_DIR"], name).read_bytes())


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_ids_and_offsets(texts):
    column = pa.array(["before", *texts])[1:]
    ids, offsets = encoder("byte_bpe_50k.json").encode(column)
    starts, ends, _ = attribution.token_spans(encoder("byte_bpe_50k.json"), column)
    for i, text in enumerate(texts):
        token_slice = slice(*offsets[i : i + 2])
        char_offset = len("".join(texts[:i]))
        expected = reference_encode(text)
        assert ids[token_slice].tolist() == expected.ids
        assert (
            list(
                zip(starts[token_slice] - char_offset, ends[token_slice] - char_offset)
            )
            == expected.offsets
        )


def test_encoder_supports_rank_files_and_rejects_non_byte_level_tokenizers():
    texts = [*EDGE_CASE_TEXTS[1:], "\n" * 1_200_000 + "x"]
    ids, _ = encoder("byte_bpe_50k.tiktoken").encode(pa.array(texts))
    assert ids.tolist() == [
        token for text in texts for token in reference_encode(text).ids
    ]
    with pytest.raises(ValueError, match="byte-level"):
        encoder("word_bpe_49k.json")


def test_packing_fills_sequences_and_round_trips_documents(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, EDGE_CASE_TEXTS[3])]
    pieces_df = packing.pack_documents(
        corpus(spark, rows, 4), sequence_length=100, end_id=50256
    )
    sequences = collect_dicts(
        packing.assemble_sequences(pieces_df, 100, pad_id=7).orderBy("sequence_id")
    )
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert {row["n_tokens"] for row in sequences[:-1]} == {100}
    restored = []
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert ids[sequence["n_tokens"] :] == [7] * (100 - sequence["n_tokens"])
        for piece in sequence["boundaries"]:
            restored += [(piece["doc_id"],)] * (piece["start"] == 0)
            assert piece["start"] == len(restored[-1]) - 1
            restored[-1] += tuple(
                ids[piece["offset"] : piece["offset"] + piece["length"]]
            )
    assert Counter(restored) == Counter(
        (doc_id, *reference_encode(text).ids, 50256) for doc_id, text in rows
    )


def test_packing_shuffles_only_when_partition_offsets_exceed_broadcast_limit(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents_df = spark.range(0, 40, 1, 4).selectExpr(
        "id AS doc_id", "repeat('word ', id) AS text"
    )
    results = []
    for limit, expect_shuffle in ((4, False), (3, True)):
        monkeypatch.setattr(packing, "BROADCAST_PARTITIONS", limit)
        pieces_df = packing.pack_documents(documents_df, sequence_length=16)
        plan = pieces_df._jdf.queryExecution().executedPlan().toString()
        assert ("hashpartitioning" in plan) == expect_shuffle
        results.append(sorted(pieces_df.collect()))
    assert results[0] == results[1]


def test_packed_snapshot_pieces_have_correct_checksums_and_no_gaps(spark):
    ids_by_doc = {
        row["doc_id"]: [*reference_encode(row["text"]).ids, 0]
        for row in read_snapshot_rows("documents")
    }
    pieces_df = queries.packed_pieces(spark, get_snapshot_path("sf0.01")).orderBy(
        "sequence_id", "offset"
    )
    position = 0
    for piece in collect_dicts(pieces_df):
        token_ids = ids_by_doc[piece["doc_id"]]
        piece_token_ids = np.array(
            token_ids[piece["start"] : piece["start"] + piece["length"]], "<u4"
        )
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(piece_token_ids),
            len(token_ids),
        )
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 1024)
        position += piece["length"]
    assert position == sum(map(len, ids_by_doc.values()))


@pytest.mark.parametrize("rule", attribution.ATTRIBUTION_RULES)
def test_section_attribution_matches_per_character_reference(spark, rule):
    spans = F.array(*(F.struct(*(F.lit(value) for value in span)) for span in SPANS))
    counts_df = attribution.count_section_tokens(
        corpus(spark, EDGE_CASE_TEXTS), spans, rule=rule
    )
    expected = defaultdict(Counter)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        char_sections = [None] * len(text or "")
        for section, (_, start, end) in enumerate(SPANS[:-1]):
            char_sections[start:end] = [section] * len(char_sections[start:end])
        for section in char_sections:
            expected[doc_id, section]["n_chars"] += 1
        for start, end in reference_encode(text).offsets:
            overlaps = Counter(char_sections[start:end])
            section_by_rule = {
                "first_character": char_sections[start],
                "last_character": char_sections[end - 1],
            }
            expected[
                doc_id, section_by_rule.get(rule, max(overlaps, key=overlaps.get))
            ]["n_tokens"] += 1
            for section, char_count in overlaps.items():
                expected[doc_id, section]["n_crossing"] += len(overlaps) > 1
                expected[doc_id, section]["prorated_tokens"] += char_count / (
                    end - start
                )
    rows = {(row["doc_id"], row["section"]): row for row in collect_dicts(counts_df)}
    assert expected.keys() <= rows.keys()
    for key, row in rows.items():
        for name in ("n_chars", "n_tokens", "n_crossing", "prorated_tokens"):
            assert row[name] == pytest.approx(expected[key][name])


def test_snapshot_section_counts_sum_to_document_totals(spark):
    counts_df = queries.section_token_counts(spark, get_snapshot_path("sf0.001"))
    totals = (
        counts_df.groupBy("doc_id", "doc_tokens").sum("n_tokens", "n_chars").collect()
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_snapshot_rows("documents", "sf0.001")
    }
    expected = [
        (doc_id, *[len(reference_encode(text))] * 2, len(text))
        for doc_id, text in texts.items()
    ]
    assert sorted(map(tuple, totals)) == sorted(expected)


def test_counts_tokens_per_field_of_concatenated_columns(spark):
    rows = [
        {"title": "Big news", "body": "Nothing happened"},
        {"doc_id": 2},
        {"doc_id": 2},
    ]
    text, spans = attribution.concat_fields(["title", "body"], " ")
    pages_df = create_literal_df(spark, rows, "doc_id long, title string, body string")
    counts_df = attribution.count_section_tokens(
        pages_df.withColumn("text", text), spans
    )
    non_empty_df = counts_df.filter("n_tokens > 0").select("doc_id", "name", "n_tokens")
    actual = Counter(map(tuple, non_empty_df.collect()))
    assert actual == {(None, "title", 2): 1, (None, "body", 2): 1, (2, None, 1): 2}


def test_null_text_yields_zero_counts_and_empty_input_yields_no_rows(spark):
    counts_df = attribution.count_section_tokens(
        corpus(spark, [None]), queries.DOCUMENT_SECTIONS
    )
    assert list(map(tuple, counts_df.collect())) == [(0, None, None, 0, 0, 0, 0, 0)]
    assert attribution.count_section_tokens(corpus(spark, []), {}).collect() == []
    assert (
        packing.assemble_sequences(packing.pack_documents(corpus(spark, []))).collect()
        == []
    )
