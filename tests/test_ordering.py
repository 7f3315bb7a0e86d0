"""Test distributed ranks, running totals and medians against Spark's built-in equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ordering
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def numbers(spark):
    """Return one large group and many small ones, with ties, nulls, negatives and close values."""
    return spark.range(6000).selectExpr(
        "id",
        "IF(id % 3 = 0, -1, id % 701) AS team",
        """CASE pmod(hash(id), 5) WHEN 0 THEN 42 WHEN 1 THEN hash(id) % 50 WHEN 2 THEN NULL
            ELSE 1000000000 + pmod(hash(id), 1000) END AS value""",
    )


def test_ranks_match_window_rank(numbers):
    expected = numbers.withColumns(
        {
            f"{name}_rank": F.rank().over(Window.orderBy(F.desc(name)))
            for name in ("value", "team")
        }
    )
    ranked = ordering.with_ranks(numbers, value_rank="value", team_rank="team")
    assert collect_sorted_rows(ranked) == collect_sorted_rows(expected)


def test_filter_top_ranked_includes_ties(spark):
    df = spark.createDataFrame([(v,) for v in (9, 8, 8, 7, 7, 7, 6)], "value int")
    top_ranked = ordering.filter_top_ranked(df, "value", 4, "rank")
    assert collect_sorted_rows(top_ranked, "rank") == [
        (1,),
        (2,),
        (2,),
        (4,),
        (4,),
        (4,),
    ]


def test_preceding_sums_match_window_sum(numbers):
    window = (
        Window.partitionBy("team")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = numbers.withColumn(
        "total", F.coalesce(F.sum("value").over(window), F.lit(0))
    )
    sum_columns = {"total": F.col("value")}
    totals = ordering.with_preceding_sums(
        numbers, ["team"], "id", F.expr("id div 500"), sum_columns
    )
    assert collect_sorted_rows(totals, "id", "total") == collect_sorted_rows(
        expected, "id", "total"
    )


def test_exact_median_matches_builtin_median(numbers):
    expected = numbers.dropna().groupBy("team").agg(F.median("value"))
    assert collect_sorted_rows(
        ordering.exact_median(numbers, ["team"], "value", "median")
    ) == collect_sorted_rows(expected)
