"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing sections separately gives counts that don't sum to the document total, because tokens
cross section boundaries. Instead, each token of the full text is mapped to its character span, and
the spans are interval-joined with the sections.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import (
    Batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from tallyhouse.llm.columns import id_and_text, sanitize_text
from tallyhouse.llm.vocabularies import ByteLevelEncoder, broadcast_vocabulary

ATTRIBUTION_RULES = ("largest_overlap", "first_character", "last_character")
_SPANS_SCHEMA = "array<struct<name:string,start:long,end:long>>"

Spans = list[tuple[str | None, int, int]]


def count_section_tokens(
    documents: DataFrame,
    sections: Column | Mapping[str, str],
    vocabulary: str = "byte_bpe_50k.json",
    *,
    rule: str = "largest_overlap",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``section`` (0-based), ``name``, ``n_chars`` and token counts per section.

    ``sections`` is either an array of ``(name, start, end)`` in 0-based, end-exclusive code point
    offsets, or a mapping of names to regular expressions whose matches are the sections. Where
    sections overlap, the last one listed takes precedence. Text outside all sections gets a row
    with a null ``section``, so a document's ``n_tokens`` always sum to its ``doc_tokens``.

    A token spanning several sections is assigned by ``rule`` to the section with the largest
    overlap (the earlier on a tie), its first character or its last character. ``n_crossing`` counts
    such tokens overlapping the section, and ``prorated_tokens`` prorates them by characters instead.

    A null or empty text without sections yields one row of zeros. Spans are clipped to the text,
    and null or reversed spans are treated as empty. Every row is counted, even if its id is null or
    duplicated. Other columns are ignored, and an empty input returns no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    vocab_broadcast = broadcast_vocabulary(documents.sparkSession, vocabulary)
    columns, patterns = id_and_text(id_column, text_column), None
    if isinstance(sections, Column):
        columns.append(sections.cast(_SPANS_SCHEMA).alias("spans"))
    else:
        patterns = {name: re.compile(pattern) for name, pattern in sections.items()}

    def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(vocab_broadcast.value)
        for batch in arrays.split_batches_by_text_size(batches, 4 << 20):
            spans = (
                _parse_spans(batch["spans"])
                if patterns is None
                else _find_pattern_spans(batch["text"], patterns)
            )
            yield _attribute_tokens(
                batch, spans, token_spans(encoder, batch["text"]), rule
            )

    return documents.select(*columns).mapInArrow(
        count_tokens,
        "doc_id long, section int, name string, n_chars long, n_tokens long, n_crossing long, "
        "prorated_tokens double, doc_tokens long",
    )


def concat_fields(
    column_names: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section span per column, treating nulls as empty."""
    fields = [sanitize_text(name) for name in column_names]
    spans = []
    start = F.lit(0)
    for name, field in zip(column_names, fields):
        end = start + F.length(field)
        spans.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return F.concat_ws(separator, *fields), F.array(*spans)


def token_spans(encoder: ByteLevelEncoder, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return token starts, token ends and per-text token offsets.

    Starts and ends are character positions in the concatenated texts. A token containing only some
    bytes of a character spans that whole character.
    """
    token_ids, token_offsets = encoder.encode(texts)
    byte_offsets = lengths_to_offsets(encoder.token_bytes[token_ids])
    cumulative_chars = np.cumsum(
        arrays.flatten_binary_array(texts)[0] & 0xC0 != 0x80, dtype=np.int32
    )
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
        token_offsets,
    )


def _parse_spans(spans: pa.Array) -> list[Spans]:
    def parse_span(span: dict | None) -> tuple[str | None, int, int]:
        name, start, end = span.values() if span else (None, None, None)
        return (
            (name, 0, 0)
            if start is None or end is None
            else (name, max(start, 0), max(end, 0))
        )

    return [
        [parse_span(span) for span in doc_spans or []]
        for doc_spans in spans.to_pylist()
    ]


def _find_pattern_spans(
    texts: pa.Array, patterns: Mapping[str, re.Pattern]
) -> list[Spans]:
    return [
        [
            (name, *match.span())
            for name, regex in patterns.items()
            for match in regex.finditer(text)
        ]
        for text in texts.to_pylist()
    ]


def _attribute_tokens(
    batch: pa.RecordBatch, spans: list[Spans], tokens: tuple[np.ndarray, ...], rule: str
) -> pa.RecordBatch:
    # Each document gets one slot per section, plus a final slot for text outside all sections.
    slot_offsets = lengths_to_offsets([len(doc_spans) + 1 for doc_spans in spans])
    lengths = pc.utf8_length(batch["text"]).to_numpy()
    char_slots = np.repeat((slot_offsets[1:] - 1).astype(np.int32), lengths)
    char_offsets = lengths_to_offsets(lengths)
    for doc_spans, first_slot, doc_start, doc_end in zip(
        spans, slot_offsets.tolist(), char_offsets, char_offsets[1:]
    ):
        doc_char_slots = char_slots[doc_start:doc_end]
        for slot, (_, start, end) in enumerate(doc_spans, first_slot):
            doc_char_slots[start:end] = slot
    segment_offsets = run_offsets(char_slots)
    counts = _count_tokens_by_slot(
        *tokens[:2],
        segment_offsets,
        char_slots[segment_offsets[:-1]],
        slot_offsets[-1],
        rule,
    )
    doc_idx = offsets_to_row_indices(slot_offsets)
    section_idx = np.arange(slot_offsets[-1]) - slot_offsets[doc_idx]
    is_remainder = section_idx == np.diff(slot_offsets)[doc_idx] - 1
    names = [
        name for doc_spans in spans for name in (*(span[0] for span in doc_spans), None)
    ]
    columns = {
        "doc_id": batch["doc_id"].take(doc_idx),
        "section": pa.array(section_idx, pa.int32(), mask=is_remainder),
        "name": pa.array(names, pa.string()),
        **counts,
        "doc_tokens": np.diff(tokens[2])[doc_idx],
    }
    return pa.record_batch(columns).filter(
        ~is_remainder | (counts["n_chars"] > 0) | (section_idx == 0)
    )


def _count_tokens_by_slot(
    starts: np.ndarray,
    ends: np.ndarray,
    segment_offsets: np.ndarray,
    segment_slots: np.ndarray,
    n_slots: int,
    rule: str,
) -> dict[str, np.ndarray]:
    """Aggregate sorted token spans by slot.

    Segment ``i`` starts at ``segment_offsets[i]`` and belongs to slot ``segment_slots[i]``.
    """
    token_offsets = starts.searchsorted(segment_offsets.astype(starts.dtype))
    last_tokens = token_offsets[1:-1] - 1
    crossing_tokens = np.unique(last_tokens[ends[last_tokens] > segment_offsets[1:-1]])
    first_segments = (
        segment_offsets.searchsorted(starts[crossing_tokens], side="right") - 1
    )
    pair_offsets = lengths_to_offsets(
        segment_offsets.searchsorted(ends[crossing_tokens]) - first_segments
    )
    crossing_idx = offsets_to_row_indices(pair_offsets)
    token_idx = crossing_tokens[crossing_idx]
    segment_idx = (
        np.arange(len(crossing_idx))
        + (first_segments - pair_offsets[:-1])[crossing_idx]
    )
    overlap = np.minimum(ends[token_idx], segment_offsets[segment_idx + 1])
    overlap -= np.maximum(starts[token_idx], segment_offsets[segment_idx])

    token_slot_pairs = np.unique_all(
        crossing_idx * n_slots + segment_slots[segment_idx]
    )
    slot_overlap = np.bincount(token_slot_pairs.inverse_indices, overlap)[
        token_slot_pairs.inverse_indices
    ]
    selected_pairs = {
        "largest_overlap": np.lexsort((-slot_overlap, crossing_idx))[pair_offsets[:-1]],
        "first_character": pair_offsets[:-1],
        "last_character": pair_offsets[1:] - 1,
    }[rule]

    def sum_by_slot(
        segments: np.ndarray | slice, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(segment_slots[segments], weights, n_slots)

    n_contained = sum_by_slot(slice(None), np.diff(token_offsets)).astype(
        np.int64
    ) - sum_by_slot(first_segments)
    prorated_crossing = sum_by_slot(
        segment_idx, overlap / (ends[token_idx] - starts[token_idx])
    ).astype(float)
    return {
        "n_chars": sum_by_slot(slice(None), np.diff(segment_offsets)).astype(np.int64),
        "n_tokens": n_contained + sum_by_slot(segment_idx[selected_pairs]),
        "n_crossing": sum_by_slot(segment_idx[token_slot_pairs.indices]),
        "prorated_tokens": n_contained + prorated_crossing,
    }
