"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995).

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block, indexing the shard in segments. Within a segment, a query's terms
are sorted by their score upper bounds. The lowest-bound terms, which together cannot reach the
current k-th best score, are non-essential. Only the essential terms' posting lists are traversed;
non-essential lists are probed for a row only while it can still reach the top k. The per-shard
top-k results are then merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    flatten_list_array,
    offsets_to_row_indices,
    run_offsets,
)
from tallyhouse.llm.tables import materialize

# Keep the first segment small: it is scored exhaustively to establish the initial threshold.
_FIRST_SEGMENT_ROWS = 512
_SEGMENT_ROWS = 16_384
_NO_THRESHOLD = np.iinfo(np.int64).min


def quantise(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Convert dense vectors to ``id``, ``terms`` (indices) and ``weights`` (``floor(scale * x)``).

    A vector is dropped if it is null, or if a component is null, non-finite or overflows a long.
    """
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < 2.0**63))
    return vectors.filter(is_valid).select(
        F.col(id_column).alias("id"),
        F.transform(vector_column, lambda _, i: i).alias("terms"),
        F.transform(scaled, lambda x: F.floor(x)).alias("weights"),
    )


def top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_row: bool = False,
    shard_rows: int = 16_384,
    block_queries: int = 4096,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, ``rank`` (from 1), ``id``, ``score``.

    Rows and queries are sparse vectors, scored by inner product: ``id``, distinct integer ``terms``
    and an equal number of signed integer ``weights``. Every row is a candidate, with score 0 if it
    shares no term with the query. ``skip_own_row`` excludes the query's own id. Ties go to the
    smaller id.

    Vectors containing nulls or arrays of unequal length are dropped. Duplicate id pairs are
    deduplicated, keeping the highest score. Other columns are ignored, and the result is empty if
    either input is. Scores that might overflow 64 bits raise an error rather than wrap around.
    """
    if k < 1:
        raise ValueError("k must be positive")
    rows = materialize(_filter_valid_vectors(rows))
    queries = materialize(_filter_valid_vectors(queries))
    n_shards = rows.count() // shard_rows + 1
    n_blocks = queries.count() // block_queries + 1
    shards = rows.withColumns(
        {
            "shard": _hash_partition_id(n_shards),
            "block": _explode_partition_ids(n_blocks),
        }
    )
    blocks = queries.withColumns(
        {
            "shard": _explode_partition_ids(n_shards),
            "block": _hash_partition_id(n_blocks),
        }
    )
    cogrouped = shards.groupBy("shard", "block").cogroup(
        blocks.groupBy("shard", "block")
    )
    shard_top_k = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, skip_own_row),
        "query_id long, id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


class Segment:
    """An inverted index over a set of rows, with each term's minimum and maximum weight."""

    def __init__(self, rows: pa.Table) -> None:
        terms, offsets = flatten_list_array(rows["terms"])
        term_order = np.argsort(terms, kind="stable")
        self.ids = rows["id"].to_numpy()
        self.postings_read = 0
        self._rows = offsets_to_row_indices(offsets)[term_order]
        self._weights = flatten_list_array(rows["weights"])[0][term_order]
        self._bounds = run_offsets(terms[term_order])
        self._terms = terms[term_order][self._bounds[:-1]]
        self._least = np.minimum.reduceat(self._weights, self._bounds[:-1])
        self._greatest = np.maximum.reduceat(self._weights, self._bounds[:-1])
        self._reach = np.maximum(self._greatest, -self._least.astype(float))

    def search(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the rows scoring at least ``threshold``."""
        term_indices, weights, cumulative_bounds = self._weakest_first(terms, weights)
        n_non_essential = int(cumulative_bounds[1:].searchsorted(threshold))
        spans = list(
            zip(
                self._bounds[term_indices].tolist(),
                self._bounds[term_indices + 1].tolist(),
            )
        )
        scores = np.zeros(len(self.ids), np.int64)
        for (start, end), weight in zip(
            spans[n_non_essential:], weights[n_non_essential:]
        ):
            posting_rows = (
                slice(None) if end - start == len(scores) else self._rows[start:end]
            )
            scores[posting_rows] += weight * self._weights[start:end]
            self.postings_read += end - start
        rows = np.flatnonzero(scores >= threshold - cumulative_bounds[n_non_essential])
        scores = scores[rows]
        for term in reversed(range(n_non_essential)):
            if not len(rows):
                break
            scores += weights[term] * self._probe(*spans[term], rows)
            competitive = np.flatnonzero(scores >= threshold - cumulative_bounds[term])
            rows = rows[competitive]
            scores = scores[competitive]
        return self.ids[rows], scores

    def _weakest_first(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return term indices and weights by ascending upper bound, and the bounds' prefix sums."""
        term_indices = self._terms.searchsorted(terms)
        is_indexed = term_indices < self._terms.searchsorted(terms, side="right")
        term_indices = term_indices[is_indexed]
        weights = weights[is_indexed]
        if self._reach[term_indices] @ np.abs(weights.astype(float)) >= 2.0**63:
            raise OverflowError(
                "inner products of these weights may not fit in 64 bits"
            )
        upper_bounds = np.maximum(
            weights * self._least[term_indices], weights * self._greatest[term_indices]
        )
        upper_bounds = np.maximum(
            upper_bounds, 0
        )  # A term contributes 0 to rows that lack it
        order = np.argsort(upper_bounds)
        return (
            term_indices[order],
            weights[order],
            np.append(0, upper_bounds[order].cumsum()),
        )

    def _probe(self, start: int, end: int, rows: np.ndarray) -> np.ndarray:
        self.postings_read += len(rows)
        posting_rows = self._rows[start:end]
        weights = self._weights[start:end]
        if len(posting_rows) == len(self.ids):
            return weights[rows]
        positions = np.minimum(posting_rows.searchsorted(rows), len(posting_rows) - 1)
        return np.where(posting_rows[positions] == rows, weights[positions], 0)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, skip_own_row: bool
) -> pa.Table:
    query_ids = block["id"].to_pylist()
    (terms, offsets), (weights, _) = flatten_list_array(
        block["terms"]
    ), flatten_list_array(block["weights"])
    empty_hits = np.empty((2, 0), np.int64)
    hits_by_query = dict.fromkeys(query_ids, empty_hits)
    segment_offsets = [
        0,
        *range(_FIRST_SEGMENT_ROWS, len(shard), _SEGMENT_ROWS),
        len(shard),
    ]
    for segment_start, segment_end in zip(segment_offsets, segment_offsets[1:]):
        segment = Segment(shard[segment_start:segment_end])
        for query_id, start, end in zip(query_ids, offsets, offsets[1:]):
            top_hits = hits_by_query[query_id]
            threshold = top_hits[1, -1] if top_hits.shape[1] == k else _NO_THRESHOLD
            hits = np.stack(
                segment.search(terms[start:end], weights[start:end], threshold)
            )
            if skip_own_row:
                hits = hits[:, hits[0] != query_id]
            hits_by_query[query_id] = _select_top_k(np.hstack([top_hits, hits]), k)
    ids, scores = np.hstack([empty_hits, *hits_by_query.values()])
    hit_query_ids = [
        query_id for query_id, top_hits in hits_by_query.items() for _ in top_hits[0]
    ]
    return pa.table(
        {"query_id": pa.array(hit_query_ids, pa.int64()), "id": ids, "score": scores}
    )


def _select_top_k(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the top k hits, deduplicated by id, from a 2 x n array of ids and scores."""
    hits = hits[:, np.lexsort((hits[0], -hits[1]))]
    return hits[:, np.sort(np.unique(hits[0], return_index=True)[1])[:k]]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("id").cast("long"),
        F.col("terms").cast("array<long>"),
        F.col("weights").cast("array<long>"),
    )
    has_no_nulls = F.forall(F.concat("terms", "weights"), lambda x: x.isNotNull())
    lengths_match = F.size("terms") == F.size("weights")
    return typed_vectors.filter(
        F.col("id").isNotNull() & has_no_nulls & lengths_match
    ).distinct()


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
