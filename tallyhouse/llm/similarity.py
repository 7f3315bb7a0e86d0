"""Cluster similar texts using MinHash signatures, LSH banding, exact verification and union-find.

Documents are read twice: once to compute signatures and once to fetch candidates. Exact duplicates
are collapsed by a 128-bit digest, so each distinct text is verified only once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_binary_array,
    offsets_to_row_indices,
    run_offsets,
    split_batches_by_text_size,
)
from tallyhouse.llm.columns import ROW_KEY_BYTES
from tallyhouse.llm.pooling import shard_count, assign_shards
from tallyhouse.llm.sketching import Banding
from tallyhouse.llm.tables import materialize
from tallyhouse.llm.verification import Similarity, find_verified_components
from tallyhouse.operators.lookup import Lookup

# Band keys can be larger than short texts, so limit the number of bands shuffled per pass.
_BANDS_PER_PASS = 16
_DIGEST_COLUMNS = ["digest", "digest_tail"]

Splitter = Callable[[Batches], Batches]


@dataclass(frozen=True)
class SimilarityClusters:
    """Each text's ``key`` and ``size``, and each duplicate's ``root`` (minimum cluster key)."""

    sizes: DataFrame
    duplicates: DataFrame


def cluster_by_similarity(
    documents: DataFrame,
    similarity: Similarity,
    banding: Banding,
    splitter: Splitter | None = None,
) -> SimilarityClusters:
    """Find the minimum key in each text's connected component of the similarity graph.

    ``documents`` must have non-null ``key`` (row key) and ``text`` columns. To compare parts of
    documents, pass a ``splitter`` that maps document batches to batches of parts whose keys are
    prefixed with the document key. Every edge is verified on the full shingle sets, and empty sets
    never match.
    """
    band_slices = {
        f"bands_from_{first_band}": slice(first_band, first_band + _BANDS_PER_PASS)
        for first_band in range(0, banding.bands, _BANDS_PER_PASS)
    }
    signatures = materialize(
        _compute_signatures(documents, similarity, banding, splitter, band_slices)
    )
    non_empty = signatures.filter("size > 0")
    n_shards = shard_count(signatures.count() * min(banding.bands, _BANDS_PER_PASS))
    buckets = union_all(
        materialize(
            _find_candidate_buckets(
                non_empty.select("digest", F.col(name).alias("bands")), n_shards
            )
        )
        for name in band_slices
    )
    # Most texts have no exact duplicate or candidate match and are filtered out here.
    digest_counts = (
        non_empty.select("digest")
        .union(buckets.select("digest"))
        .groupBy("digest")
        .count()
    )
    repeated_digests = Lookup(digest_counts.filter("count > 1"), ["digest"])
    candidates = materialize(
        repeated_digests.sieve(non_empty.select("key", "size", *_DIGEST_COLUMNS))
    )
    candidates_by_digest = candidates.groupBy(*_DIGEST_COLUMNS, "size")
    representatives = materialize(
        candidates_by_digest.agg(
            F.min("key").alias("node"), F.count("*").alias("copies")
        )
    )
    members = _merge_buckets(buckets).join(representatives, "digest")
    members = materialize(members.select("group", F.col("node").alias("key"), "size"))
    roots = find_verified_components(
        members,
        materialize(_get_member_texts(members, documents, splitter)),
        similarity,
    )
    clusters = representatives.join(roots, "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    clusters = clusters.select(
        *_DIGEST_COLUMNS, "copies", F.coalesce("root", "node").alias("root")
    )
    duplicates = (
        Lookup(clusters, _DIGEST_COLUMNS, "copies")
        .attach(candidates)
        .filter("key != root")
    )
    return SimilarityClusters(
        signatures.select("key", "size"), duplicates.select("key", "root")
    )


def _compute_signatures(
    documents: DataFrame,
    similarity: Similarity,
    banding: Banding,
    splitter: Splitter | None,
    band_slices: dict[str, slice],
) -> DataFrame:
    def fingerprint_texts(texts: pa.Array) -> tuple[np.ndarray, ...]:
        hashes, offsets = shingles = similarity.shingle(texts)
        spans = zip(offsets.tolist(), offsets[1:].tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in spans]
        )
        return (
            np.frombuffer(digests, np.int64),
            np.diff(offsets),
            banding.keys(shingles),
        )

    def compute_batch_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(
            splitter(batches) if splitter else batches, 2 << 20
        ):
            # Sketching makes many passes over the data, so use chunks that fit in the CPU cache.
            fingerprints = (
                fingerprint_texts(chunk["text"])
                for chunk in split_batches_by_text_size([batch], 1 << 17)
            )
            digests, sizes, band_keys = map(np.concatenate, zip(*fingerprints))
            columns = {
                "key": batch["key"],
                "digest": digests[::2],
                "digest_tail": digests[1::2],
            }
            for name, band_slice in band_slices.items():
                pass_keys = band_keys[:, band_slice]
                columns[name] = to_binary_array(
                    pass_keys, np.arange(len(batch) + 1) * pass_keys.shape[1]
                )
            yield pa.record_batch(columns | {"size": sizes})

    band_fields = ", ".join(f"{name} binary" for name in band_slices)
    schema = f"key binary, digest long, digest_tail long, {band_fields}, size long"
    return documents.select("key", "text").mapInArrow(compute_batch_signatures, schema)


def _find_candidate_buckets(signatures: DataFrame, n_shards: int) -> DataFrame:
    """Return ``bucket`` and ``digest`` rows for LSH buckets with multiple distinct texts.

    Nearly all buckets are singletons, so keys are shuffled as packed arrays and expanded to rows
    only on collision. Each batch sends one member of a bucket to that bucket's shard. Its other
    members are already known to collide and are sharded by digest to avoid skew from hot buckets.
    """

    def shard_band_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        for digests, keys in _deduplicate_signatures(batches):
            sort_order = np.argsort(keys, axis=None)
            keys, digests = keys.take(sort_order), digests[
                sort_order // keys.shape[1]
            ].view(np.uint64)
            is_duplicate = np.append(False, keys[1:] == keys[:-1])
            entries = {
                "keys": keys,
                "digests": digests,
                "shared": is_duplicate | np.roll(is_duplicate, -1),
            }
            duplicate_indices = np.flatnonzero(is_duplicate)[
                np.argsort(digests[is_duplicate])
            ]
            for selection, shard_keys in (
                (~is_duplicate, keys),
                (duplicate_indices, digests),
            ):
                shards = assign_shards(shard_keys[selection], n_shards)
                offsets = run_offsets(shards)
                packed = {
                    name: to_binary_array(values[selection], offsets)
                    for name, values in entries.items()
                }
                yield pa.record_batch({"shard": shards[offsets[:-1]], **packed})

    def find_collisions(shard: pa.Table) -> pa.Table:
        keys = flatten_binary_array(shard["keys"], np.int64)[0]
        is_shared = flatten_binary_array(shard["shared"], bool)[0]
        candidate_indices = np.flatnonzero(is_shared | _candidate_duplicate_mask(keys))
        candidate_indices = candidate_indices[np.argsort(keys[candidate_indices])]
        keys = keys[candidate_indices]
        digests = flatten_binary_array(shard["digests"], np.int64)[0][candidate_indices]
        offsets = run_offsets(keys)
        bucket_indices = offsets_to_row_indices(offsets)
        starts = offsets[:-1]
        may_span_shards = np.logical_or.reduceat(is_shared[candidate_indices], starts)
        min_digests = np.minimum.reduceat(digests, starts)
        has_collision = may_span_shards | (
            min_digests != np.maximum.reduceat(digests, starts)
        )
        # Use the minimum digest as a complete bucket's id, so a pair gets the same id across bands.
        bucket_ids = np.where(may_span_shards, keys[starts], min_digests)
        return pa.table(
            {"bucket": bucket_ids[bucket_indices], "digest": digests}
        ).filter(has_collision[bucket_indices])

    shards = signatures.mapInArrow(
        shard_band_keys, "shard int, keys binary, digests binary, shared binary"
    )
    return (
        shards.groupBy("shard")
        .applyInArrow(find_collisions, "bucket long, digest long")
        .distinct()
    )


def _deduplicate_signatures(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each digest and its band keys once per partition to avoid shuffling duplicates."""
    seen = np.empty(0, np.int64)
    for batch in batches:
        digests, row_indices = np.unique(batch["digest"].to_numpy(), return_index=True)
        insert_positions = seen.searchsorted(digests)
        is_new = insert_positions == seen.searchsorted(digests, side="right")
        if is_new.any():
            seen = np.insert(seen, insert_positions[is_new], digests[is_new])
            keys = flatten_binary_array(batch["bands"], np.uint64)[0].reshape(
                len(batch), -1
            )
            yield digests[is_new], keys[row_indices[is_new]]


def _candidate_duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Flag all duplicated keys, allowing a few false positives. Much faster than argsort."""
    sorted_keys = np.sort(keys)
    bitmap = np.zeros(1 << 20, bool)
    bitmap[sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] & (len(bitmap) - 1)] = (
        True
    )
    return bitmap[keys & (len(bitmap) - 1)]


def _merge_buckets(buckets: DataFrame) -> DataFrame:
    """Merge buckets with the same minimum digest into one ``group``."""
    min_digests = buckets.groupBy("bucket").agg(
        F.min("digest").alias("group"), F.count("*").alias("n")
    )
    group_lookup = Lookup(
        min_digests.filter(F.col("group") != F.col("bucket")), ["bucket"], "n"
    )
    group = F.coalesce("group", "bucket").alias("group")
    return (
        group_lookup.attach(buckets)
        .select(group, "digest")
        .repartition("digest")
        .distinct()
    )


def _get_member_texts(
    members: DataFrame, documents: DataFrame, splitter: Splitter | None
) -> DataFrame:
    document_keys = members.select(
        F.substring("key", 1, ROW_KEY_BYTES).alias("key")
    ).distinct()
    texts = Lookup(document_keys, ["key"]).sieve(documents.select("key", "text"))
    if splitter:
        texts = texts.mapInArrow(splitter, "key binary, text string")
    return texts.join(members.hint("shuffle_hash"), "key", "left_semi")
