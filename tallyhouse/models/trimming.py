"""Iterative sigma clipping: apply the three-sigma rule until no more outliers are removed.

One huge amount inflates its bank's standard deviation and masks smaller outliers; iterating finds
them. Convergence takes dozens of iterations, and a Spark job for each would be slow. The retained
amounts always form one range, so the iterations only need prefix sums over a bank's sorted amounts.

A bank with few distinct amounts is handled by one task. A larger bank is first pre-aggregated into
narrow amount buckets (the ``band`` column). Whenever a cutoff falls inside a bucket, that bucket
and its neighbours are expanded into individual amounts and the bank is reprocessed. A pass that
splits no bucket is exact, and it is usually the second or third.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import magnitude_bucket
from tallyhouse.sources.scratch import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEIGHBOURS = 4
_RESULT_SCHEMA = """
    bank_id string, rounds bigint, rows_kept bigint, rows_removed bigint, kept_cents string,
    highest_cents bigint, kept_mean double, kept_std double, cut_bands array<bigint>"""


def trim_until_stable(
    transactions: DataFrame, threshold: float = 3.0, amounts_per_task: int = 50_000
) -> DataFrame:
    """Return, per bank, how many iterations removed rows and statistics of the remaining rows."""
    if threshold < 1:
        raise ValueError("a threshold below 1 could remove all of a bank's rows")

    def trim_group(bins: pa.Table) -> pa.Table:
        return _trim_bank(bins, Fraction(str(threshold)))

    cents = F.expr("bigint(amount * 100) AS cents")
    histogram = materialize(
        transactions.groupBy("bank_id", cents).agg(F.expr("count(*) AS rows"))
    )
    histogram = histogram.withColumn("band", magnitude_bucket("cents", 512))
    sizes = histogram.groupBy("bank_id").agg(F.expr("count(*) AS amounts"))
    large_banks = Lookup(
        sizes.filter(f"amounts > {amounts_per_task}"), ["bank_id"], weight="amounts"
    )
    sized_df = large_banks.attach(histogram)
    bins = _pieces(
        opened=sized_df.filter("amounts IS NULL"), closed=sized_df.filter("amounts > 0")
    )
    passes = []
    while True:
        passes.append(
            materialize(
                bins.groupBy("bank_id").applyInArrow(trim_group, _RESULT_SCHEMA)
            )
        )
        pending_banks = (
            passes[-1].filter("size(cut_bands) > 0").select("bank_id", "rows_kept")
        )
        if pending_banks.isEmpty():
            break
        pending_lookup = Lookup(pending_banks, ["bank_id"], weight="rows_kept")
        pending_histogram = pending_lookup.attach(histogram).filter(
            "rows_kept IS NOT NULL"
        )
        buckets_to_expand = union_all(passes).selectExpr(
            "bank_id", "explode(cut_bands) AS band"
        )
        bins = _pieces(
            opened=pending_histogram.join(
                buckets_to_expand, ["bank_id", "band"], "left_semi"
            ),
            closed=pending_histogram.join(
                buckets_to_expand, ["bank_id", "band"], "left_anti"
            ),
        )
    converged_df = union_all(passes).filter("size(cut_bands) = 0")
    return converged_df.selectExpr(
        "bank_id",
        "int(rounds) AS rounds",
        "rows_kept",
        "rows_removed",
        "CAST(CAST(kept_cents AS decimal(25,0)) * 0.01 AS decimal(25,2)) AS kept_volume",
        "CAST(highest_cents * 0.01 AS decimal(15,2)) AS max_kept_amount",
        "kept_mean",
        "kept_std",
    )


def _pieces(opened: DataFrame, closed: DataFrame) -> DataFrame:
    """Build one histogram bin per amount in ``opened`` and one per bucket in ``closed``.

    High-precision sums are passed to Python as strings.
    """
    decimal_cents = "CAST(cents AS decimal(19,0))"
    bucket_bins = closed.groupBy("bank_id", "band").agg(
        F.expr("min(cents) AS low"),
        F.expr("max(cents) AS high"),
        F.expr("sum(rows) AS rows"),
        F.expr(f"string(sum({decimal_cents} * rows)) AS total"),
        F.expr(f"string(sum({decimal_cents} * cents * rows)) AS squares"),
    )
    amount_bins = opened.selectExpr(
        "bank_id",
        "band",
        "cents AS low",
        "cents AS high",
        "rows",
        f"string({decimal_cents} * rows) AS total",
        f"string({decimal_cents} * cents * rows) AS squares",
    )
    return bucket_bins.unionByName(amount_bins)


def _trim_bank(bins: pa.Table, threshold: Fraction) -> pa.Table:
    bins = bins.sort_by("low")
    buckets, lows, highs = (
        bins[name].to_numpy().tolist() for name in ("band", "low", "high")
    )
    prefix_sums = [
        list(accumulate(map(int, bins[name].to_numpy()), initial=0))
        for name in ("rows", "total", "squares")
    ]
    start, end, iterations, split_buckets = 0, len(lows), 0, set()
    while True:
        n, total, sum_squares = (sums[end] - sums[start] for sums in prefix_sums)
        scaled_var = n * sum_squares - total * total
        if scaled_var == 0:
            break
        # An amount x is retained if |n * x - total| <= margin.
        margin = math.isqrt(math.floor(threshold**2 * n * scaled_var / (n - 1)))
        lower_bound = -((margin - total) // n)
        upper_bound = (total + margin) // n
        new_start = bisect_left(highs, lower_bound, start, end)
        new_end = bisect_right(lows, upper_bound, start, end)
        for edge in (new_start, new_end - 1):
            if lows[edge] < lower_bound or highs[edge] > upper_bound:
                split_buckets.add(buckets[edge])
        if (new_start, new_end) == (start, end):
            break
        start, end, iterations = new_start, new_end, iterations + 1
    to_expand = sorted(
        {b + i for b in split_buckets for i in range(-_NEIGHBOURS, _NEIGHBOURS + 1)}
    )
    return pa.table(
        {
            "bank_id": bins["bank_id"][:1],
            "rounds": [iterations],
            "rows_kept": [n],
            "rows_removed": [prefix_sums[0][-1] - n],
            "kept_cents": [str(total)],
            "highest_cents": [highs[end - 1]],
            "kept_mean": [total / (100 * n)],
            "kept_std": [
                math.sqrt(scaled_var / (n * (n - 1))) / 100 if scaled_var else 0.0
            ],
            "cut_bands": pa.array([to_expand], pa.list_(pa.int64())),
        }
    )
