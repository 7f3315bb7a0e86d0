"""Helpers for tasks that process Arrow batches.

Variable-length rows are stored as a flat ``values`` array and an ``offsets`` array, where row ``i``
is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def split_batches_by_text_size(
    batches: Batches, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + 32
        split_offsets = run_offsets(lengths_to_offsets(row_sizes)[:-1] // target_bytes)
        for start, end in zip(split_offsets[:-1], split_offsets[1:]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, with 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Build a list array from values and offsets, with a single row if offsets are omitted.

    NumPy ``uint64`` hashes are reinterpreted as ``int64`` to match Spark's signed longs.
    """
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    list_offsets = [0, len(values)] if offsets is None else offsets
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column, which must not contain nulls."""
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from values and offsets.

    Spark copies binary values in bulk, whereas it copies lists element by element.
    """
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace only and return the words and row offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(
        row_sums(
            non_empty, lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        )
    )
    return words if non_empty.all() else words.filter(non_empty), offsets


def dictionary_encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words and the dictionary index of each word."""
    encoded = pc.dictionary_encode(words)
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes, encoded.indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` values, indexed by start position."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = values[:num_windows].astype(np.uint64)
    for step in range(1, width):
        hashes *= GOLDEN_RATIO
        hashes += values[step : step + num_windows]
    return splitmix64(hashes)


def in_repeated_window(
    codes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of values covered by an n-gram of length ``width`` repeated within its row."""
    row_indices = offsets_to_row_indices(offsets)
    hashes = window_hashes(splitmix64(codes + (row_indices << 32)), width)
    starts = np.flatnonzero(row_indices[: len(hashes)] == row_indices[width - 1 :])
    starts = starts[pd.Series(hashes[starts]).duplicated(keep=False).to_numpy()]
    is_covered = np.zeros(len(codes), bool)
    for step in range(width):
        is_covered[starts + step] = True
    return is_covered
