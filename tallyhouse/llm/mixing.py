"""Mix sources to target weights by fitting whole documents to each source's budget.

Each source gets as many full passes as its target allows. To fill the remaining budget, its
documents are counted by exact size, a bounded knapsack decides how many of each size to select, and
that many are sampled by a seeded hash. The knapsack only needs the counts: a source of n tokens has
fewer than sqrt(2n) + 1 distinct sizes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import row_key
from tallyhouse.llm.tables import materialize

# Salt buckets for ranking documents of the same source and size, as duplicates can cause skew.
_STRIPES = 4096
# Tokens of the proportional sample the knapsack may reallocate, tried in order until an exact fit.
_RESERVES = (1 << 10, 1 << 13, 1 << 16, 1 << 19, 1 << 22)


def measure_documents(
    documents: DataFrame,
    size: Column,
    *,
    id_column: str = "doc_id",
    source_column: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (0 if null or negative) and ``row_key`` per row."""
    return materialize(
        documents.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(source_column).cast("string").alias("source"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            _whole_row_key(id_column),
        )
    )


def compute_source_sizes(document_sizes: DataFrame) -> DataFrame:
    """Return the total ``source_size`` of each ``source``, treating null as its own source."""
    return document_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def allocate_budget(sources: DataFrame, epochs: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to a table of ``source_size`` and ``weight`` with one row per source.

    The total budget, ``epochs`` times the sum of all sizes, is allocated by weight. Each target is
    capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other
    sources. A null or non-positive weight gets a target of 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    # Water-filling: sources reach their caps in this order. Each row assumes that exactly the
    # preceding sources are capped; the largest resulting budget per unit weight is the correct one.
    cap_window = Window.orderBy(F.try_divide(cap, weight), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_budget = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    capped_weight = (
        F.sum(weight).over(cap_window.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    remaining_budget = epochs * F.sum("source_size").over(full_window) - capped_budget
    candidate_rates = sources.withColumn(
        "target",
        F.try_divide(remaining_budget, F.sum(weight).over(full_window) - capped_weight),
    )
    target = F.least(cap.cast("double"), weight * F.max("target").over(full_window))
    return candidate_rates.withColumn("target", target)


def fit_to_targets(
    document_sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (selected size) to each document.

    Documents are never split, and copy counts within a source differ by at most one. A source's
    ``taken`` sizes sum to its rounded target, or to the closest sum the knapsack finds.

    A source without a target contributes nothing, and zero-size documents are only included in full
    passes. Every row counts, even with a null or duplicate id. The sample depends on the seed, not
    on row order or partitioning. Empty input produces no rows.
    """
    sample_hash = F.xxhash64(
        "doc_id", F.when(F.isnull("doc_id"), F.col("row_key")), F.lit(seed)
    )
    # Wrap the source in a struct to get a null-safe join key.
    rows = document_sizes.withColumns(
        {
            "origin": F.struct("source"),
            "draw": sample_hash,
            "stripe": F.pmod(sample_hash, F.lit(_STRIPES)),
        }
    )
    bucket_counts = materialize(
        rows.groupBy("origin", "size", "stripe").agg(F.count("*").alias("held"))
    )
    size_counts = bucket_counts.groupBy("origin", "size").agg(
        F.sum("held").alias("held")
    )
    budgets = targets.select(
        F.struct("source").alias("origin"), F.col("target").cast("double")
    )
    plans = (
        size_counts.join(budgets, "origin", "left")
        .fillna({"target": 0.0})
        .groupBy("origin")
    )
    plans = plans.applyInArrow(
        lambda source: _plan_source(source, seed),
        "origin struct<source:string>, size long, source_size long, target double, passes long, "
        "wanted long",
    )
    size_window = Window.partitionBy("origin", "size").orderBy("stripe")
    quota = F.col("wanted") - (F.sum("held").over(size_window) - F.col("held"))
    quotas = bucket_counts.join(plans, ["origin", "size"]).withColumn("quota", quota)
    bucket_window = Window.partitionBy("origin", "size", "stripe")
    rank = F.row_number().over(bucket_window.orderBy("draw", "row_key"))
    copies = F.col("passes") + (rank <= F.col("quota")).cast("long")
    with_copies = rows.join(quotas, ["origin", "size", "stripe"]).withColumn(
        "copies", copies
    )
    selected_size = (F.col("copies") * F.col("size")).alias("taken")
    return with_copies.select(
        *document_sizes.columns, "source_size", "target", "copies", selected_size
    )


def repeat_documents(
    documents: DataFrame, mix: DataFrame, *, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Repeat each document by its copy count in ``mix``, preserving all columns.

    A seeded shuffle spreads out each document's copies and interleaves the sources.
    """
    rows = documents.select(_whole_row_key(id_column), F.struct("*").alias("row"))
    copy_counts = (
        mix.groupBy("row_key").agg(F.sum("copies").alias("copies")).filter("copies > 0")
    )
    selected = rows.dropDuplicates(["row_key"]).join(copy_counts, "row_key")
    repeated = selected.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    with_sort_key = repeated.select(
        "row", F.xxhash64("row_key", "copy", F.lit(seed)).alias("draw")
    )
    return (
        with_sort_key.repartition("draw").sortWithinPartitions("draw").select("row.*")
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive size to select so that they sum to the budget.

    Each size is first sampled proportionally, which preserves the length distribution. Part of that
    sample is then released, and a bounded knapsack over all unselected documents fills the gap.
    More is released until the fit is exact. For budgets of up to four million tokens the whole
    sample can be released, so the sum is the closest possible, with ties going to the lower one.
    """
    if budget <= 0 or not len(sizes):
        return np.zeros_like(counts)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sizes))
    size_gcd = int(np.gcd.reduce(sizes))
    sizes = sizes[order] // size_gcd
    counts = counts[order]
    target = budget / size_gcd
    quotas = np.floor(counts.cumsum() * (target / (sizes @ counts)) + rng.random())
    quotas = np.minimum(np.diff(quotas, prepend=0).astype(np.int64), counts)
    prefix_sums = (quotas * sizes).cumsum() - quotas * sizes
    for reserve in _RESERVES:
        fixed = np.clip((int(target) - reserve - prefix_sums) // sizes, 0, quotas)
        selected = (
            fixed
            + _knapsack(sizes[::-1], (counts - fixed)[::-1], target - fixed @ sizes)[
                ::-1
            ]
        )
        if abs(selected @ sizes - target) <= 0.5 or not fixed.any():
            break
    return selected[np.argsort(order)]


def _knapsack(sizes: np.ndarray, counts: np.ndarray, target: float) -> np.ndarray:
    """Return the counts with total size nearest the target, by subset-sum dynamic programming."""
    reachable = np.zeros(int(target + min(target, sizes.max())) + 2, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    items = []
    for size_index, quantity in _binary_split_counts(
        np.minimum(counts, (len(reachable) - 1) // sizes)
    ):
        if reachable[int(np.ceil(target - 0.5))]:
            break
        weight = quantity * sizes[size_index]
        new_sums = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, len(items)
        items.append((size_index, quantity))
    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = sums[np.abs(sums - target).argmin()]
    while total:
        size_index, quantity = items[backpointers[total]]
        selected[size_index] += quantity
        total -= quantity * sizes[size_index]
    return selected


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into chunks of 1, 2, 4 and so on, whose subsets sum to any smaller count."""
    for size_index, count in enumerate(counts.tolist()):
        chunk_size = 1
        while count > 0:
            yield size_index, min(chunk_size, count)
            count = count - chunk_size
            chunk_size = 2 * chunk_size


def _plan_source(size_counts: pa.Table, seed: int) -> pa.Table:
    size_counts = size_counts.sort_by("size")
    sizes = size_counts["size"].to_numpy()
    counts = size_counts["held"].to_numpy()
    total = int(sizes @ counts)
    budget = max(round(size_counts["target"][0].as_py()), 0)
    passes, remainder = divmod(budget, total) if total else (0, 0)
    sample_counts = np.zeros_like(counts)
    sample_counts[sizes > 0] = fit_budget(
        sizes[sizes > 0], counts[sizes > 0], remainder, seed
    )
    source_stats = {
        "source_size": np.full(len(sizes), total),
        "passes": np.full(len(sizes), passes),
    }
    passthrough_columns = {
        name: size_counts[name] for name in ("origin", "size", "target")
    }
    return pa.table({**passthrough_columns, **source_stats, "wanted": sample_counts})


def _whole_row_key(id_column: str) -> Column:
    return row_key(F.col(id_column), F.struct("*").cast("string")).alias("row_key")
