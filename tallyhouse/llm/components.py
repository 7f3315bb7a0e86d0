"""Connected components using distributed union-find.

Each task runs union-find on its partition's edges and maps every node to its smallest local root.
Between passes, pointer jumping links nodes to their grandparents, and edges are repartitioned by
node so that the roots assigned by different tasks are merged. The algorithm converges when every
component is a star graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Batches
from tallyhouse.llm.tables import materialize
from tallyhouse.operators.lookup import Lookup

LINKS_PER_TASK = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return every non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` must have two non-null columns of the same type (numeric, string or binary). It is
    evaluated twice.
    """
    edges_df = edges_df.toDF("node", "root")
    schema = "node {0}, root {0}".format(edges_df.dtypes[0][1])
    n_partitions = edges_df.count() // LINKS_PER_TASK + 1
    if n_partitions == 1:
        return materialize(
            edges_df.repartition(1).mapInArrow(_union_find_partition, schema)
        )
    while True:
        forest_df = materialize(
            edges_df.repartition(n_partitions, "node").mapInArrow(
                _union_find_partition, schema
            )
        )
        unresolved = Lookup(_find_unresolved_nodes(forest_df), ["root"], "children")
        if not unresolved.size:
            return forest_df
        edges_df = unresolved.attach(forest_df).select(
            "node", F.coalesce("above", "root").alias("root")
        )


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``size - 1``."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _union_find_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[name] for name in ("node", "root") for batch in batches]
    )
    encoded = pc.dictionary_encode(endpoints)
    sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
    nodes = encoded.dictionary.take(sort_order)
    left, right = np.argsort(sort_order)[encoded.indices.to_numpy()].reshape(2, -1)
    roots = find_component_roots(len(nodes), left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
    )


def _find_unresolved_nodes(forest_df: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and children."""
    children_df = forest_df.select(
        F.col("node").alias("id"), F.col("root").alias("parent")
    )
    endpoints_df = children_df.unionByName(
        forest_df.select(F.col("root").alias("id")), allowMissingColumns=True
    )
    node_stats_df = endpoints_df.groupBy(F.col("id").alias("root")).agg(
        F.min("parent").alias("above"),
        F.count("parent").alias("parents"),
        F.count_if(F.isnull("parent")).alias("children"),
    )
    return node_stats_df.filter("parents > 1 OR parents = 1 AND children > 0").drop(
        "parents"
    )
