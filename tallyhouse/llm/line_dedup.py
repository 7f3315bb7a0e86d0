"""Remove exact and near-duplicate lines from a corpus using MinHash over character shingles."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    offsets_to_row_indices,
    split_batches_by_text_size,
)
from tallyhouse.llm.columns import (
    ROW_KEY_BYTES,
    read_uint32,
    extract_doc_id,
    key_and_text,
    row_key,
)
from tallyhouse.llm.similarity import cluster_by_similarity
from tallyhouse.llm.sketching import Banding, character_shingles
from tallyhouse.llm.tables import materialize_with_cleanup
from tallyhouse.llm.verification import Similarity

# Pair recall is 99.95% at similarity 0.8; at 0.85, four pairs in a million are missed.
LINE_BANDING = Banding(bands=32, rows=7)


def find_repeated_lines(
    documents: DataFrame,
    *,
    shingle_characters: int = 5,
    threshold: float = 0.8,
    banding: Banding = LINE_BANDING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return duplicate lines: ``doc_id``, ``line``, ``kept_doc_id``, ``kept_line``, ``row_key``.

    Lines are split on ``\\n`` and numbered from 0. They are lowercased, whitespace-normalised and
    compared as sets of character shingles; a line shorter than the shingle width is one shingle.
    Lines whose Jaccard similarity meets the threshold are linked, including within a document.
    Only the first line of each connected component is kept, by document id and then position.

    Blank lines are always kept, and null texts have no lines. Null ids sort last. Rows with the
    same id and text count as one document. Other columns are ignored, and empty input produces no
    rows.
    """
    similarity = Similarity(
        partial(character_shingles, width=shingle_characters), threshold
    )
    keyed_texts = documents.select(*key_and_text(id_column, text_column))
    duplicates = materialize_with_cleanup(
        documents.sparkSession,
        lambda: cluster_by_similarity(
            keyed_texts, similarity, banding, _split_lines
        ).duplicates,
    )
    key, root = F.col("key"), F.col("root")
    return duplicates.select(
        extract_doc_id(key).alias("doc_id"),
        read_uint32(key, ROW_KEY_BYTES).cast("int").alias("line"),
        extract_doc_id(root).alias("kept_doc_id"),
        read_uint32(root, ROW_KEY_BYTES).cast("int").alias("kept_line"),
        F.substring(key, 1, ROW_KEY_BYTES).alias("row_key"),
    )


def remove_lines(
    documents: DataFrame,
    duplicates: DataFrame,
    *,
    count_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_lines`, preserving all rows and columns.

    A text with every line removed becomes empty, and a null text stays null. ``count_column`` names
    a column to add or overwrite with the number of lines removed.
    """
    removals = duplicates.groupBy("row_key").agg(F.collect_set("line").alias("gone"))
    join_key = row_key(F.col(id_column), F.col(text_column)).alias("row_key")
    rows = documents.select(join_key, F.struct("*").alias("row"))
    text = F.col("row")[text_column]
    removed_indices = F.col("gone")
    lines = F.col("lines")
    joined = rows.join(removals.hint("shuffle_hash"), "row_key", "left")
    joined = joined.withColumn(
        "lines", F.when(removed_indices.isNotNull(), F.split(text, "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: lines[i]), "\n"
    )
    new_text = F.when(removed_indices.isNull(), text).otherwise(deduplicated_text)
    row = F.col("row").withField(f"`{text_column}`", new_text)
    if count_column:
        row = row.withField(
            f"`{count_column}`", F.coalesce(F.array_size(removed_indices), F.lit(0))
        )
    return joined.select(F.inline(F.array(row)))


def _split_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split texts into lines, keyed by the document key plus a 4-byte big-endian line number."""
    for batch in split_batches_by_text_size(batches, 4 << 20):
        lines = pc.split_pattern(batch["text"], "\n")
        offsets = lengths_to_offsets(pc.list_value_length(lines).to_numpy())
        doc_indices = offsets_to_row_indices(offsets)
        line_numbers = (
            (np.arange(len(doc_indices)) - offsets[doc_indices])
            .astype(">u4")
            .view(np.uint8)
        )
        row_keys = flatten_binary_array(batch["key"])[0].reshape(-1, ROW_KEY_BYTES)
        line_keys = np.hstack([row_keys[doc_indices], line_numbers.reshape(-1, 4)])
        line_keys = to_binary_array(
            line_keys, np.arange(len(line_keys) + 1) * line_keys.shape[1]
        )
        yield pa.record_batch({"key": line_keys, "text": lines.flatten()})
