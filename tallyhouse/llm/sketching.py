"""Compute shingles, MinHash signatures and LSH band keys for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import lengths_to_offsets, splitmix64

Shingles = tuple[np.ndarray, np.ndarray]

# Each 32-bit coordinate packs the round number in the high bits and a hash value in the low bits.
_VALUE_BITS = 20


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are candidates if their signatures match in all rows of any band."""

    bands: int
    rows: int
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.bands, self.rows) < 1 or self.bands * self.rows > 2000:
            raise ValueError("a signature must have between 1 and 2000 coordinates")

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: Shingles) -> np.ndarray:
        """Return a 64-bit bucket key for each shingle set and band."""
        n_bins = self.bands * self.rows
        coordinates = fast_sketch(shingles, n_bins, self.seed) * (
            splitmix64(np.arange(n_bins)) | 1
        )
        return splitmix64(coordinates.reshape(-1, self.rows, self.bands).sum(axis=1))


def word_shingles(texts: pa.Array, width: int) -> Shingles:
    """Return 64-bit hashes of the distinct ``width``-word shingles, after ASCII lowercasing."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    hashes, codes = arrays.dictionary_encode_words(words)
    return distinct(_hash_shingles(hashes[codes], offsets, width))


def character_shingles(texts: pa.Array, width: int) -> Shingles:
    """Lowercase, normalize whitespace and return 64-bit hashes of ``width``-character shingles."""
    words, offsets = arrays.split_words(pc.utf8_lower(texts))
    normalized = pc.binary_join(
        arrays.to_list_array(words, offsets), pa.scalar(" ", words.type)
    )
    concatenated = arrays.flatten_binary_array(normalized)[0].tobytes().decode()
    characters = np.frombuffer(concatenated.encode("utf-32-le"), "<u4") + np.uint64(1)
    return _hash_shingles(
        characters, lengths_to_offsets(pc.utf8_length(normalized).to_numpy()), width
    )


def distinct(shingles: Shingles) -> Shingles:
    """Sort and deduplicate each row's shingles."""
    hashes, offsets = shingles[0].copy(), shingles[1]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], lengths_to_offsets(
        arrays.row_sums(is_new[:-1], offsets)
    )


def fast_sketch(shingles: Shingles, n_bins: int, seed: int = 0) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row per set.

    Each of the first ``n_bins`` rounds hashes every shingle to a bin and a value. A bin keeps the
    minimum value from the earliest round that hit it. Round ``n_bins + b`` assigns all shingles to
    bin ``b``, so no bin stays empty. A set is complete once all its bins are filled, after about
    ``n + n_bins * log(n_bins)`` insertions. Two sets match in a bin with probability equal to their
    Jaccard similarity, and the fraction of matching bins satisfies the same Chernoff bounds as
    independent MinHash.
    """
    hashes = shingles[0].astype(np.uint32)
    offsets = shingles[1]
    empty_sentinel = np.iinfo(np.uint32).max
    sketch = np.full((len(offsets) - 1, n_bins), empty_sentinel, np.uint32)
    multipliers = splitmix64(np.arange(2 * n_bins) + (seed << 16)).astype(np.uint32) | 1
    active_rows = np.flatnonzero(np.diff(offsets)).astype(np.uint32)
    lengths = np.diff(offsets)[active_rows]
    start_round = 0
    while len(active_rows):
        # Later rounds never overwrite earlier ones, so rounds can be batched for small sets.
        end_round = min(
            start_round + 1 + start_round // 2,
            n_bins if start_round < n_bins else 2 * n_bins,
        )
        rounds = np.arange(start_round, end_round, dtype=np.uint32)[:, None]
        values = multipliers[rounds] * hashes
        row_offsets = np.repeat(active_rows * n_bins, lengths)
        if start_round < n_bins:
            bins = values >> 11
            bins *= n_bins
            bins >>= 21
            bins += row_offsets
        else:
            bins = row_offsets + (rounds - n_bins)
        values &= (1 << _VALUE_BITS) - 1
        values |= rounds << _VALUE_BITS
        np.minimum.at(
            sketch.reshape(-1), bins.reshape(-1).astype(np.intp), values.reshape(-1)
        )
        has_empty_bins = sketch[active_rows].max(axis=1) == empty_sentinel
        hashes = hashes[np.repeat(has_empty_bins, lengths)]
        active_rows = active_rows[has_empty_bins]
        lengths = lengths[has_empty_bins]
        start_round = end_round
    return sketch


def _hash_shingles(values: np.ndarray, offsets: np.ndarray, width: int) -> Shingles:
    """Hash each row's sliding windows. Short rows are padded to one shingle; empty rows yield none."""
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if padding.any():
        values = np.insert(values, np.repeat(offsets[1:], padding), 0)
    shingle_counts = np.where(lengths > 0, lengths + padding - width + 1, 0)
    run_lengths = np.stack(
        [shingle_counts, lengths + padding - shingle_counts], axis=1
    ).reshape(-1)
    is_within_row = np.repeat(np.tile([True, False], len(shingle_counts)), run_lengths)
    hashes = arrays.window_hashes(values, width)
    return hashes[is_within_row[: len(hashes)]], lengths_to_offsets(shingle_counts)
