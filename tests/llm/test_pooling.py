"""Tests for corpus-wide aggregation by key against a pure Python reference."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import pooling
from tallyhouse.llm.arrays import to_list_array, splitmix64
from tallyhouse.llm.pooling import get_block_array, get_merged_values
from tallyhouse.llm.tables import materialize
from tests.llm.support import collect_dicts

BLOCKS = 300


@pytest.mark.parametrize(
    "cohort_shards, most_askers", [(2048, BLOCKS), (4, BLOCKS // 5)]
)
def test_each_block_receives_aggregates_for_its_keys(
    spark, monkeypatch, cohort_shards, most_askers
):
    original_merge = pooling._merge

    def merge_with_size_check(requests, *args):
        assert len(requests) <= most_askers
        return original_merge(requests, *args)

    def aggregate_block(block):
        keys = np.sort(splitmix64(get_block_array(block, "keys")))
        values = np.full(len(keys), block["value"][0].as_py())
        return keys, {"total": values, "least": values}

    def attach_aggregates(block, aggregates):
        keys = get_block_array(block, "keys")
        columns = {
            name: to_list_array(get_merged_values(aggregates, name))
            for name in ("total", "least")
        }
        return pa.table(
            {"keys": to_list_array(keys[np.argsort(splitmix64(keys))]), **columns}
        )

    monkeypatch.setattr(pooling, "KEYS_PER_SHARD", 30)
    monkeypatch.setattr(pooling, "SHARDS_PER_COHORT", cohort_shards)
    monkeypatch.setattr(pooling, "_merge", merge_with_size_check)
    # Key 0 appears in every block, and the key unique to the first block sums to 0.
    rows = [
        {"value": n, "keys": [0, 1 + n % 7, 10 + n // 2, 1000 + n]}
        for n in range(BLOCKS)
    ]
    values_by_key = defaultdict(list)
    for row in rows:
        for key in row["keys"]:
            values_by_key[key].append(row["value"])
    blocks = pooling.store_blocks(
        create_literal_df(spark, rows, "value long, keys array<long>")
    )
    aggregates_df = materialize(
        pooling.aggregate_across_blocks(
            blocks, aggregate_block, {"total": "sum", "least": "min"}, 4 * BLOCKS
        )
    )
    assert (
        aggregates_df.groupBy().sum("counted_keys").first()[0] == len(values_by_key) - 1
    )
    schema = "keys array<long>, total array<long>, least array<long>"
    actual = collect_dicts(
        pooling.map_blocks_with_aggregates(
            blocks, aggregates_df, attach_aggregates, schema
        )
    )
    assert len(actual) == BLOCKS
    for row in actual:
        assert row["total"] == [sum(values_by_key[key]) for key in row["keys"]]
        assert row["least"] == [min(values_by_key[key]) for key in row["keys"]]
