"""Aggregate by key across the corpus and return the results to the blocks containing each key.

A corpus has about as many distinct n-grams as words, so one row per n-gram would shuffle many times
the size of the text. Instead, each block of documents pre-aggregates its keys and sends them as
arrays, one per shard (hash range). A shard receives each key at most once per block, regardless of
its frequency, and responds in request order, so responses can omit the keys.

With millions of blocks, the arrays would shrink to single keys and a hot key's shard would receive
a request from every block. Blocks are therefore hashed into fixed-size cohorts for two-level
aggregation. Each cohort merges its own shards first, then sends requests as a block would. This
limits a task's fan-in to the cohort size or the number of cohorts: a few thousand at 100 TB.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    run_offsets,
)
from tallyhouse.llm.tables import materialize

KEYS_PER_SHARD = 1_500_000
SHARDS_PER_COHORT = 2048

Values = dict[str, np.ndarray]
BlockAggregator = Callable[[pa.RecordBatch], tuple[np.ndarray, Values]]


def shard_count(n_keys: int) -> int:
    """Return the number of shards needed for each to fit in a task's memory."""
    return n_keys // KEYS_PER_SHARD + 1


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition unsigned hash keys into shards. Sorted keys yield sorted shard ids."""
    return ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int32
    )


def store_blocks(blocks: DataFrame) -> DataFrame:
    """Add a unique ``block`` id and materialize, so rows and ids are stable across later passes."""
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def aggregate_across_blocks(
    blocks: DataFrame,
    aggregate_block: BlockAggregator,
    merges: Mapping[str, str],
    n_keys: int,
) -> DataFrame:
    """Aggregate values by key across all blocks and return the results for each block's keys.

    ``aggregate_block`` returns a block's sorted distinct keys and their named value arrays.
    ``merges`` maps each name to ``"sum"`` or ``"min"``, and ``n_keys`` is an upper bound on the
    total key count of all blocks. Each output row has ``block``, ``shard`` and one array per name.
    Summing ``counted_keys`` gives the number of distinct keys whose first aggregate is nonzero.
    """
    n_shards = shard_count(n_keys)
    n_cohorts = -(-n_shards // SHARDS_PER_COHORT)
    n_cohort_shards = -(-n_shards // n_cohorts)
    value_fields = ", ".join(f"{name} array<long>" for name in merges)
    request_schema = f"block long, shard int, keys array<long>, {value_fields}"
    response_schema = f"block long, shard int, counted_keys long, {value_fields}"

    def build_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_single_row_batches(batches):
            yield _build_shard_requests(
                block["block"][0], *aggregate_block(block), n_cohort_shards
            )

    def aggregate_shard(asked: pa.Table) -> pa.Table:
        key_indices, distinct_keys = pd.factorize(_get_request_keys(asked))
        aggregates = _merge(asked, merges, key_indices, len(distinct_keys))
        return _build_shard_responses(
            asked,
            aggregates,
            key_indices,
            np.count_nonzero(next(iter(aggregates.values()))),
        )

    def merge_cohort_requests(asked: pa.Table) -> pa.Table:
        distinct_keys, key_indices = np.unique(
            _get_request_keys(asked), return_inverse=True
        )
        aggregates = _merge(asked, merges, key_indices, len(distinct_keys))
        return pa.table(
            _build_shard_requests(
                asked["relay"][0], distinct_keys, aggregates, n_shards
            )
        )

    def route_responses(asked: pa.Table, responses: pa.Table) -> pa.Table:
        _, key_indices = np.unique(_get_request_keys(asked), return_inverse=True)
        aggregates = {name: get_merged_values(responses, name) for name in merges}
        return _build_shard_responses(
            asked, aggregates, key_indices, responses["counted_keys"].to_numpy().sum()
        )

    requests = blocks.mapInArrow(build_requests, request_schema)
    if n_cohorts == 1:
        return requests.groupBy("shard").applyInArrow(aggregate_shard, response_schema)
    relay_id = F.pmod(F.xxhash64("block"), n_cohorts) * n_cohort_shards + F.col("shard")
    requests_by_relay = materialize(requests.withColumn("relay", relay_id)).groupBy(
        "relay"
    )
    responses = (
        requests_by_relay.applyInArrow(merge_cohort_requests, request_schema)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, response_schema)
    )
    return requests_by_relay.cogroup(
        materialize(responses).groupBy("block")
    ).applyInArrow(route_responses, response_schema)


def map_blocks_with_aggregates(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its shard responses and apply ``func``."""
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(func, schema)
    )


def get_merged_values(responses: pa.Table, name: str) -> np.ndarray:
    """Return a block's merged values in the order of its sorted distinct keys."""
    return flatten_list_array(responses.select(["shard", name]).sort_by("shard")[name])[
        0
    ]


def iter_single_row_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row batch."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def get_block_array(block: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Return a block's list column as a NumPy array."""
    return block[name][0].values.to_numpy(zero_copy_only=False)


def _build_shard_requests(
    requester_id: pa.Scalar, keys: np.ndarray, values: Values, n_shards: int
) -> pa.RecordBatch:
    """Split sorted keys and their values into one row of arrays per non-empty shard."""
    shards = assign_shards(keys, n_shards)
    offsets = run_offsets(shards)
    list_columns = {
        name: to_list_array(column, offsets)
        for name, column in {"keys": keys, **values}.items()
    }
    requester_ids = pa.repeat(requester_id, len(offsets) - 1)
    return pa.record_batch(
        {"block": requester_ids, "shard": shards[offsets[:-1]], **list_columns}
    )


def _get_request_keys(asked: pa.Table) -> np.ndarray:
    return flatten_list_array(asked["keys"])[0].view(np.uint64)


def _merge(
    asked: pa.Table, merges: Mapping[str, str], places: np.ndarray, size: int
) -> Values:
    aggregates = {}
    for name, operation in merges.items():
        ufunc, identity = (
            (np.add, 0) if operation == "sum" else (np.minimum, np.iinfo(np.int64).max)
        )
        aggregates[name] = np.full(size, identity)
        ufunc.at(aggregates[name], places, flatten_list_array(asked[name])[0])
    return aggregates


def _build_shard_responses(
    asked: pa.Table, aggregates: Values, places: np.ndarray, n_keys: int
) -> pa.Table:
    offsets = lengths_to_offsets(pc.list_value_length(asked["keys"]).to_numpy())
    list_columns = {
        name: to_list_array(values[places], offsets)
        for name, values in aggregates.items()
    }
    key_counts = np.zeros(len(asked), np.int64)
    key_counts[0] = n_keys
    routing_columns = {name: asked[name] for name in ("block", "shard")}
    return pa.table({**routing_columns, "counted_keys": key_counts, **list_columns})
