"""Exact Jaccard verification of candidate groups, without enumerating candidate pairs.

A group that fits in one block is verified by one task, which emits a spanning forest of its edges.
A larger group is split into blocks that share an anchor member, which connects a cluster of near
duplicates in linear time. The few members outside its largest component are then compared with
every block.

If many members remain outside, as with texts that only share a passage, overlapping groups are
merged and then split by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): similar sets share
one of their rarest shingles. Each step is applied only if it reduces the comparison cost, and
neither loses an edge.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from tallyhouse.llm.components import connected_components, find_component_roots
from tallyhouse.llm.pooling import (
    get_block_array,
    aggregate_across_blocks,
    get_merged_values,
    map_blocks_with_aggregates,
    store_blocks,
)
from tallyhouse.llm.sketching import Shingles, distinct
from tallyhouse.llm.tables import materialize
from tallyhouse.operators.lookup import Lookup

# A block holds about a million shingles. Each member adds a weight of 2,048, for 512 members at most.
BLOCK_WEIGHT = 1 << 20
_MEMBER_WEIGHT = 2048
_FEW_MEETINGS = 4
_MATRIX_CELLS = 1 << 22
_TAG_BITS = 32


@dataclass(frozen=True)
class Similarity:
    """A shingling function and the minimum Jaccard similarity for a match, to six decimal places."""

    shingle: Callable[[pa.Array], Shingles]
    threshold: float

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def reached(self, common: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return whether pairs of sets meet the threshold, using integer arithmetic.

        ``common`` is the intersection size and ``total`` is the sum of the two set sizes.
        """
        return 1_000_000 * common >= round(1_000_000 * self.threshold) * (
            total - common
        )

    def sets(self, texts: pa.Array) -> Shingles:
        """Return the distinct shingles of each text."""
        return distinct(self.shingle(texts))


@dataclass(frozen=True)
class _Unsettled:
    """Members of groups that still span multiple components.

    ``size`` is the member count and ``cost`` is the number of rows needed to compare them pairwise.
    The ``outside`` column flags members not in their group's largest component. ``outer`` is the
    number of blocks they fill, and ``parts`` is the block count for the whole group.
    """

    members: DataFrame | None = None
    size: int = 0
    cost: int = 0

    @property
    def is_cheap(self) -> bool:
        return self.cost <= _FEW_MEETINGS * self.size

    def or_cheaper(self, other: "_Unsettled") -> "_Unsettled":
        return other if other.cost < self.cost else self


def find_verified_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected components (``node``, ``root``) of all similar pairs that share a group.

    ``members`` has ``group``, ``key`` and ``size`` (approximate shingle count); ``texts`` has
    ``key`` and ``text``. Both are read several times, so they should be materialized.
    """

    def verify_groups(
        groups: DataFrame, *known_edges: DataFrame
    ) -> tuple[DataFrame, _Unsettled]:
        with_counts = _with_block_counts(groups)
        edges = _link_blocks(_assign_anchored_blocks(with_counts), texts, similarity)
        components = connected_components(union_all([edges, *known_edges]))
        return components, _find_unresolved_members(
            with_counts.where("blocks > 1"), components
        )

    roots, unresolved = verify_groups(members)
    if not unresolved.is_cheap:
        unresolved = unresolved.or_cheaper(
            _find_unresolved_members(_merge_overlapping(unresolved.members), roots)
        )
    if not unresolved.is_cheap:
        regrouped = _group_by_rare_shingles(unresolved.members, texts, similarity)
        if regrouped.count() < unresolved.cost:
            roots, remaining = verify_groups(regrouped, roots)
            unresolved = unresolved.or_cheaper(remaining)
    if not unresolved.size:
        return roots
    edges = _link_blocks(_meetings(unresolved.members), texts, similarity)
    return connected_components(union_all([edges, roots]))


def _weight() -> Column:
    return F.sum(F.col("size") + _MEMBER_WEIGHT)


def _required_block_count(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_WEIGHT)


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Add each group's number of ``blocks`` and, if above 1, its smallest member as ``anchor``."""
    groups = members.groupBy("group").agg(
        _required_block_count(_weight()).alias("blocks"),
        F.min(F.struct("size", "key"))["key"].alias("anchor"),
    )
    multi_block_groups = Lookup(groups.where("blocks > 1"), ["group"], "blocks")
    return multi_block_groups.attach(members).fillna({"blocks": 1})


def _assign_anchored_blocks(members: DataFrame) -> DataFrame:
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64("key"), "blocks"))
    is_anchor = F.col("key") == F.col("anchor")
    assigned = members.withColumn(
        "place", F.explode(F.when(is_anchor, all_blocks).otherwise(hashed_block))
    )
    block_id = F.xxhash64("group", "place")
    return assigned.select(block_id.alias("block"), "key", is_anchor.alias("travels"))


def _find_unresolved_members(
    multi_block_members: DataFrame, roots: DataFrame
) -> _Unsettled:
    if multi_block_members.isEmpty():
        return _Unsettled()
    with_roots = multi_block_members.join(roots, F.col("key") == F.col("node"), "left")
    with_roots = materialize(
        with_roots.select(
            "group", "key", "size", F.coalesce("root", "key").alias("root")
        )
    )
    components = with_roots.groupBy("group", "root").agg(_weight().alias("weight"))
    outer_blocks = _required_block_count(F.sum("weight") - F.max("weight"))
    groups = components.groupBy("group").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main"),
        outer_blocks.alias("outer"),
        (outer_blocks + _required_block_count(F.max("weight"))).alias("parts"),
    )
    unresolved_groups = Lookup(groups.where("outer > 0"), ["group"], "parts")
    if not unresolved_groups.size:
        return _Unsettled()
    members = (
        unresolved_groups.attach(with_roots)
        .where("outer > 0")
        .selectExpr("*", "root != main AS outside")
    )
    size, cost = members.selectExpr(
        "count(*)", "sum(IF(outside, parts, outer))"
    ).first()
    return _Unsettled(members, size, cost)


def _merge_overlapping(members: DataFrame) -> DataFrame:
    """Relabel each group with the smallest id among the groups it overlaps.

    Many LSH bands produce the same set of candidates.
    """
    min_group = F.min("group").over(Window.partitionBy("key")).alias("least")
    overlaps = members.select("group", min_group).groupBy("group")
    labels = overlaps.agg(F.min("least").alias("name"), F.count("*").alias("held"))
    relabelled = Lookup(labels, ["group"], "held").attach(members)
    return materialize(
        relabelled.select(F.col("name").alias("group"), "key", "size").distinct()
    )


def _meetings(unresolved: DataFrame) -> DataFrame:
    """Pair a group's partitions into blocks, so each ``outside`` member is compared with all others."""
    is_outside = F.col("outside")
    outer_parts = F.col("outer")
    total_parts = F.col("parts")
    key_hash = F.xxhash64("key")
    part = F.when(is_outside, F.pmod(key_hash, outer_parts)).otherwise(
        outer_parts + F.pmod(key_hash, total_parts - outer_parts)
    )
    other_parts = F.sequence(
        F.lit(0), F.when(is_outside, total_parts).otherwise(outer_parts) - 1
    )
    block_id = F.xxhash64("group", F.least(part, "other"), F.greatest(part, "other"))
    paired = unresolved.withColumn("other", F.explode(other_parts))
    return paired.select(block_id.alias("block"), "key", is_outside.alias("travels"))


def _link_blocks(
    blocks: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    def emit_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_blocks(batches):
            roots = _roots_within_blocks(batch, similarity)
            non_roots = np.flatnonzero(roots != np.arange(len(batch)))
            keys = batch["key"]
            yield pa.record_batch(
                {"node": keys.take(non_roots), "root": keys.take(roots[non_roots])}
            )

    # Sort replicated members first in each block so they get many children rather than many parents.
    sort_order = ["block", F.desc("travels")]
    members = (
        blocks.join(texts, "key").repartition("block").sortWithinPartitions(sort_order)
    )
    return materialize(members.mapInArrow(emit_edges, "node binary, root binary"))


def _align_batches_to_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no block is split across batches."""
    pending = []
    for batch in arrays.split_batches_by_text_size(batches, 1 << 19):
        last_block_start = run_offsets(batch["block"].to_numpy())[-2]
        if last_block_start or pending and pending[-1]["block"][0] != batch["block"][0]:
            yield pa.concat_batches([*pending, batch[:last_block_start]])
            pending = []
        pending.append(batch[last_block_start:])
    if pending:
        yield pa.concat_batches(pending)


def _roots_within_blocks(batch: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    hashes, offsets = similarity.sets(batch["text"])
    sizes = np.diff(offsets)
    block_offsets = run_offsets(batch["block"].to_numpy()).tolist()
    roots = np.empty(len(batch), np.int64)
    for start, end in zip(block_offsets, block_offsets[1:]):
        set_sizes = sizes[start:end]
        intersections = _pairwise_intersection_sizes(
            hashes[offsets[start] : offsets[end]], set_sizes
        )
        roots[start:end] = start + _roots_from_adjacency(
            similarity.reached(intersections, set_sizes[:, None] + set_sizes)
        )
    return roots


def _roots_from_adjacency(adjacency: np.ndarray) -> np.ndarray:
    """Return each node's component root, given a symmetric adjacency matrix."""
    np.fill_diagonal(adjacency, True)
    min_neighbour = adjacency.argmax(axis=1)
    left, right = np.nonzero(adjacency & (min_neighbour[:, None] > min_neighbour))
    return find_component_roots(
        len(adjacency), min_neighbour[left], min_neighbour[right]
    )[min_neighbour]


def _pairwise_intersection_sizes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets in a block."""
    num_sets = len(sizes)
    if num_sets == 2:
        sorted_hashes = np.sort(hashes)
        return np.full(
            (2, 2), np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )
    sort_order = np.argsort(hashes)
    doc_freq = np.diff(run_offsets(hashes[sort_order]))
    set_ids = np.repeat(np.arange(num_sets), sizes)[
        sort_order[np.repeat(doc_freq > 1, doc_freq)]
    ]
    offsets = lengths_to_offsets(doc_freq[doc_freq > 1])
    intersections = np.zeros((num_sets, num_sets), np.int64)
    chunk_size = _MATRIX_CELLS // num_sets
    for start in range(0, len(offsets) - 1, chunk_size):
        chunk_offsets = offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(chunk_offsets) - 1, num_sets), np.float32)
        incidence[
            offsets_to_row_indices(chunk_offsets),
            set_ids[chunk_offsets[0] : chunk_offsets[-1]],
        ] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections


def _group_by_rare_shingles(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Split groups by prefix filtering. Similar members share their rarest common shingle's group.

    With its shingles sorted rarest first, a text joins a shingle's group only if the suffix starting
    at that shingle is long enough to match the smallest text containing it. The group id comes from
    that smallest text, so the many shingles of one shared passage form a single group.
    """

    def build_shingle_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_text_size(batches, 1 << 20):
            hashes, offsets = similarity.sets(batch["text"])
            hashes ^= np.repeat(
                arrays.splitmix64(batch["group"].to_numpy()), np.diff(offsets)
            )
            tags = np.diff(offsets) << _TAG_BITS | batch["salt"].to_numpy()
            list_values = {"keys": batch["key"], "tags": tags, "shingles": hashes}
            columns = {
                name: to_list_array(values) for name, values in list_values.items()
            }
            yield pa.record_batch({"total": [len(hashes)], **columns})

    def compute_shingle_stats(
        block: pa.RecordBatch,
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        tags = get_block_array(block, "tags")
        shingles = np.unique_all(get_block_array(block, "shingles").view(np.uint64))
        min_tags = np.full(len(shingles.values), tags.max())
        np.minimum.at(
            min_tags, shingles.inverse_indices, np.repeat(tags, tags >> _TAG_BITS)
        )
        return shingles.values, {"holders": shingles.counts, "smallest": min_tags}

    def apply_prefix_filter(block: pa.Table, aggregates: pa.Table) -> pa.Table:
        sizes = get_block_array(block, "tags") >> _TAG_BITS
        offsets = lengths_to_offsets(sizes)
        text_ids = offsets_to_row_indices(offsets)
        doc_freq = get_merged_values(aggregates, "holders")
        _, shingle_ids = np.unique(
            get_block_array(block, "shingles").view(np.uint64), return_inverse=True
        )
        shingle_ids = shingle_ids[
            np.lexsort((shingle_ids, doc_freq[shingle_ids], text_ids))
        ]
        group_ids = get_merged_values(aggregates, "smallest")[shingle_ids]
        suffix_lengths = offsets[text_ids + 1] - np.arange(len(text_ids))
        can_match = similarity.reached(
            suffix_lengths, sizes[text_ids] + (group_ids >> _TAG_BITS)
        )
        is_candidate = can_match & (doc_freq[shingle_ids] > 1)
        memberships = pd.DataFrame(
            {"text": text_ids[is_candidate], "group": group_ids[is_candidate]}
        ).drop_duplicates()
        text_ids = memberships["text"].to_numpy()
        group_ids = memberships["group"].to_numpy()
        keys = block["keys"][0].values.take(text_ids)
        return pa.table({"group": group_ids, "key": keys, "size": sizes[text_ids]})

    salt = F.pmod(F.xxhash64("group", "key"), F.lit(1 << _TAG_BITS)).alias("salt")
    salted = members.select("group", "key", salt).join(texts, "key")
    schema = "total long, keys array<binary>, tags array<long>, shingles array<long>"
    blocks = store_blocks(salted.mapInArrow(build_shingle_blocks, schema))
    total_shingles = blocks.groupBy().sum("total").first()[0]
    aggregates = aggregate_across_blocks(
        blocks,
        compute_shingle_stats,
        {"holders": "sum", "smallest": "min"},
        total_shingles,
    )
    return materialize(
        map_blocks_with_aggregates(
            blocks,
            materialize(aggregates),
            apply_prefix_filter,
            "group long, key binary, size long",
        )
    )
