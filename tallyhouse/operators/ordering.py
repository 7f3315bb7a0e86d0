"""Exact running totals, ranks and medians that avoid processing a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def magnitude_bucket(value_col: str, resolution: int) -> Column:
    """Return an order-preserving, log-scale bucket number without scanning the data.

    Each bucket has a relative width of ``1 / resolution``, so values up to 10**17 fall in fewer
    than ``40 * resolution`` buckets regardless of the row count.
    """
    return F.expr(f"floor(sign({value_col}) * log1p(abs({value_col})) * {resolution})")


def with_preceding_sums(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    block: Column,
    terms: Mapping[str, Column],
    group_totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each term's running total per group, sorted by ``order`` and excluding the current row.

    ``group_totals`` are summed over the whole group instead. ``block`` splits each group into
    contiguous ranges and must be non-decreasing in ``order``. Rows are summed within their block,
    so the group-level window only processes one subtotal per block.
    """
    group_totals = group_totals or {}
    df = df.withColumn("block", block)
    block_keys = ["block", *group]
    group_window = Window.partitionBy(*group)
    preceding = (Window.unboundedPreceding, -1)
    preceding_blocks = group_window.orderBy("block").rowsBetween(*preceding)
    preceding_rows = (
        Window.partitionBy(*block_keys).orderBy(order).rowsBetween(*preceding)
    )
    offsets_df = (
        df.groupBy(*block_keys)
        .agg(
            *(
                F.sum(term).alias(name)
                for name, term in {**terms, **group_totals}.items()
            )
        )
        .select(
            *block_keys,
            *(
                F.sum(name).over(preceding_blocks).alias(f"{name}_offset")
                for name in terms
            ),
            *(F.sum(name).over(group_window).alias(name) for name in group_totals),
        )
    )
    return (
        df.repartition(*block_keys)
        .withColumns(
            {name: F.sum(term).over(preceding_rows) for name, term in terms.items()}
        )
        .join(offsets_df, block_keys)
        .withColumns(
            {n: F.expr(f"coalesce({n}, 0) + coalesce({n}_offset, 0)") for n in terms}
        )
        .drop("block", *(f"{name}_offset" for name in terms))
    )


def with_ranks(df: DataFrame, **rank_cols: str) -> DataFrame:
    """Add a descending rank per numeric column: 1 plus the number of rows with a greater value.

    Nulls rank last. Equal values are aggregated before sorting, so a large tie is sorted as a
    single row.
    """
    sort_keys = {
        name: f"coalesce(-CAST({value_col} AS decimal(38,16)), CAST('1e21' AS decimal(38,16)))"
        for name, value_col in rank_cols.items()
    }
    stack_args = ", ".join(f"'{name}', {key}" for name, key in sort_keys.items())
    stack_expr = f"stack({len(rank_cols)}, {stack_args}) AS (ranking, sort_key)"
    unpivoted_df = df.selectExpr("struct(*) AS row", stack_expr)
    preceding_counts_df = with_preceding_sums(
        unpivoted_df.groupBy("ranking", "sort_key").count(),
        group=["ranking"],
        order="sort_key",
        block=magnitude_bucket("sort_key", 4096),
        terms={"ahead": F.col("count")},
    )
    ranked_df = unpivoted_df.join(preceding_counts_df, ["ranking", "sort_key"])
    if len(rank_cols) == 1:
        return ranked_df.select("row.*", F.expr("int(ahead + 1)").alias(*rank_cols))
    ranks = (
        F.expr(f"max(IF(ranking = '{n}', int(ahead + 1), NULL)) AS {n}")
        for n in rank_cols
    )
    wide_df = ranked_df.groupBy("row").agg(
        *ranks, F.expr(f"count(*) div {len(rank_cols)} AS alike")
    )
    return wide_df.select("*", F.expr("explode(sequence(1, alike))")).select(
        "row.*", *rank_cols
    )


def filter_top_ranked(
    df: DataFrame, value_col: str, top_n: int, rank_col: str
) -> DataFrame:
    """Return the ``top_n`` rows by ``value_col``, including ties, with the rank in ``rank_col``."""
    top_values_df = df.select(value_col).orderBy(F.desc(value_col)).limit(top_n)
    ranks_df = (
        top_values_df.agg(
            F.sort_array(F.collect_list(value_col), asc=False).alias("descending")
        )
        .select(F.posexplode("descending").alias("ahead", value_col))
        .groupBy(value_col)
        .agg(F.expr(f"min(ahead) + 1 AS {rank_col}"))
    )
    # At most ``top_n`` rows are broadcast.
    return df.join(F.broadcast(ranks_df), value_col)


def exact_median(
    df: DataFrame, group: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Return the exact median of an integer column per group, as a double. Keys must not be null.

    Spark's ``median`` holds all of a group's distinct values in one task. To avoid that, rows are
    first counted per narrow bucket. Only the one or two buckets around the median keep their
    individual values; every other bucket is represented by its minimum, weighted by its row count.
    """
    bucketed_df = df.select(
        *group, value_col, magnitude_bucket(value_col, 512).alias("band")
    ).dropna()
    group_window = Window.partitionBy(*group)
    histogram_df = (
        bucketed_df.groupBy(*group, "band")
        .agg(
            F.count("*").alias("weight"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
        .withColumn("up_to", F.sum("weight").over(group_window.orderBy("band")))
        .withColumn("total", F.sum("weight").over(group_window))
    )
    needs_detail = "low < high AND 2 * up_to >= total AND 2 * (up_to - weight) <= total"
    coarse_df = histogram_df.filter(f"NOT ({needs_detail})").selectExpr(
        *group, f"low AS {value_col}", "weight"
    )
    detail_df = bucketed_df.join(
        histogram_df.filter(needs_detail), [*group, "band"], "left_semi"
    )
    weighted_df = coarse_df.unionByName(
        detail_df.selectExpr(*group, value_col, "1L AS weight")
    )
    return weighted_df.groupBy(*group).agg(
        F.expr(f"percentile({value_col}, 0.5, weight) AS {alias}")
    )
