"""Sequence packing: concatenate all documents and split the tokens into fixed-length sequences.

The first pass tokenizes each partition once and stores its token ids with partition-local offsets.
A prefix sum over the partition totals converts those to global offsets, and the second pass splits
documents at sequence boundaries. Tokens are never shuffled, and only the last sequence is padded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Batches, to_binary_array, split_batches_by_text_size
from tallyhouse.llm.columns import id_and_text
from tallyhouse.llm.tables import materialize
from tallyhouse.llm.vocabularies import ByteLevelEncoder, broadcast_vocabulary

ID_BYTES = 4
# Maximum partition count for broadcasting start offsets: about 80 MB, for 256 TB of input.
BROADCAST_PARTITIONS = 2_000_000


def pack_documents(
    documents: DataFrame,
    vocabulary: str = "byte_bpe_50k.json",
    *,
    sequence_length: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into fixed-length sequences and return one row per document segment.

    Returns ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids``, as little-endian unsigned 32-bit
    integers. Documents are concatenated in input partition and row order.

    Every document ends with ``end_id``, so null or empty text yields one token. Each row is a
    separate document, even if its id is null or duplicated. Long documents span as many sequences
    as needed. Other columns are ignored, and empty input produces no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    texts = documents.select(*id_and_text(id_column, text_column))
    # Offsets are stored with their rows, so a retry that reads rows in a different order is safe.
    encoded = materialize(_encode_partitions(texts, vocabulary, end_id))
    partition_totals = encoded.groupBy("part").agg(
        F.sum("doc_tokens").alias("part_tokens")
    )
    preceding_tokens = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
        "part_tokens"
    )
    partition_starts = materialize(
        partition_totals.select("part", preceding_tokens.alias("part_start"))
    )
    if partition_starts.count() <= BROADCAST_PARTITIONS:
        partition_starts = F.broadcast(partition_starts)
    doc_start = F.col("part_start") + F.col("part_offset")
    return _split_at_sequence_boundaries(
        encoded.join(partition_starts, "part").withColumn("first", doc_start),
        sequence_length,
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build training rows with ``sequence_id``, ``n_tokens``, padded ``ids`` and ``boundaries``."""
    segment_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(segment_struct)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, ID_BYTES * sequence_length, padding).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_partitions(texts: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    vocabulary_broadcast = broadcast_vocabulary(texts.sparkSession, vocabulary)

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(vocabulary_broadcast.value)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in split_batches_by_text_size(batches, 4 << 20):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "part_offset": token_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )
            token_offset += len(ids)

    return texts.mapInArrow(
        encode, "doc_id long, part int, part_offset long, doc_tokens long, ids binary"
    )


def _split_at_sequence_boundaries(encoded: DataFrame, size: int) -> DataFrame:
    doc_start = F.col("first")
    sequence_start = F.col("sequence_id") * size
    sequence_ids = F.expr(
        f"sequence(first div {size}, (first + doc_tokens - 1) div {size})"
    )
    segment_start = F.greatest(doc_start, sequence_start)
    length = (
        F.least(doc_start + F.col("doc_tokens"), sequence_start + size) - segment_start
    )
    ids = F.substring(
        "ids", (segment_start - doc_start) * ID_BYTES + 1, length * ID_BYTES
    )
    return encoded.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        (segment_start - doc_start).alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        ids.alias("ids"),
    )
