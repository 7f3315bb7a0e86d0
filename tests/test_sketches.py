"""Test sketch estimates against exact values computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.operators import sketches
from tallyhouse.plans import customer_counts
from tallyhouse.queries import customers
from tallyhouse.queries.processing_sql import CLEAN_TRANSACTIONS
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def transactions(snapshot):
    return run_sql(CLEAN_TRANSACTIONS, snapshot).to_pylist()


def group_transactions(transactions, get_group_keys):
    groups = defaultdict(list)
    for row in transactions:
        for key in get_group_keys(row["bank_id"], row["transaction_date"].date()):
            groups[key].append(row)
    return groups


def distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_daily_estimates(spark, snapshot, transactions):
    groups = group_transactions(transactions, lambda bank, day: [(bank, day)])
    result = customers.approx_daily_aggregates(spark, snapshot).collect()
    assert len(result) == len(groups)
    for bank, day, volume, count, median, customer_count, id_count in result:
        rows = groups[bank, day]
        amounts = [row["amount"] for row in rows]
        assert (volume, count) == (sum(amounts), len(amounts))
        assert median in amounts
        assert sum(amount < median for amount in amounts) <= 0.51 * count
        assert sum(amount > median for amount in amounts) <= 0.51 * count
        assert count >= customer_count == approx_count(distinct(rows, "customer_id"))
        assert count >= id_count == approx_count(distinct(rows, "transaction_id"))


def test_customer_rollup(spark, snapshot, transactions):
    def get_rollup_keys(bank, day):
        month = day.replace(day=1)
        return [
            ("bank_month", bank, month),
            ("bank", bank, None),
            ("month", None, month),
            ("all", None, None),
        ]

    groups = group_transactions(transactions, get_rollup_keys)
    result = customers.approx_customer_rollup(spark, snapshot).collect()
    assert len(result) == len(groups)
    for *key, count, estimate in result:
        rows = groups[tuple(key)]
        assert (count, estimate) == (
            len(rows),
            approx_count(distinct(rows, "customer_id")),
        )


def test_amount_quantiles(spark, snapshot, transactions):
    groups = group_transactions(
        transactions, lambda bank, day: [("bank", bank), ("system", None)]
    )
    result = customers.approx_amount_quantiles(spark, snapshot).collect()
    assert len(result) == len(groups)
    for scope, bank, count, min_amount, max_amount, *quantiles in result:
        amounts = sorted(row["amount"] for row in groups[scope, bank])
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert quantiles == sorted(quantiles)
        for percentile, value in zip(sketches.PERCENTILES, quantiles, strict=True):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert (
                min(abs(rank - percentile * count / 100) for rank in ranks)
                <= 0.002 * count + 1
            )


def assert_heavy_hitters(result, exact_counts):
    total = sum(exact_counts.values())
    estimates = {customer: estimate for customer, estimate, _ in result}
    assert {row.total_transactions for row in result} == {total}
    assert {c for c, count in exact_counts.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for customer, estimate in estimates.items():
        assert (
            exact_counts[customer]
            >= 0.0005 * total
            >= abs(estimate - exact_counts[customer])
        )


def test_heavy_hitters(spark, snapshot, transactions):
    result = customers.approx_heavy_customers(spark, snapshot).collect()
    assert_heavy_hitters(result, Counter(row["customer_id"] for row in transactions))


@pytest.mark.parametrize("partitions", [1, 300])
def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, partitions):
    customer_expr = """CASE WHEN id < 400 THEN 'early' WHEN id % 1000 < 2 THEN 'steady'
        WHEN id % 3 = 0 THEN 'settlement' WHEN id % 2999 = 0 THEN 'light' ELSE string(id) END"""
    df = spark.range(0, 400_000, 1, partitions).selectExpr(
        f"{customer_expr} AS customer_id"
    )
    exact_counts = Counter(df.toArrow()["customer_id"].to_pylist())
    assert_heavy_hitters(sketches.find_frequent_customers(df).collect(), exact_counts)


def test_stored_sketches_merge_across_loads_and_ignore_retries(spark, warehouse):
    def make_transactions(start_id, end_id):
        return spark.range(start_id, end_id).selectExpr(
            "'B1' AS bank_id",
            "string(id) AS customer_id",
            "TIMESTAMP '2025-09-01 12:00:00Z' AS transaction_date",
        )

    customer_counts.add_transactions(warehouse, make_transactions(0, 100_000), "first")
    for _ in range(2):
        customer_counts.add_transactions(
            warehouse, make_transactions(50_000, 150_000), "second"
        )
    counts = customer_counts.count_customers(warehouse).filter("level = 'all'")
    assert collect_sorted_rows(counts, "transaction_count", "approx_customers") == [
        (200_000, approx_count(150_000))
    ]
    (sketch_row,) = warehouse.read(customer_counts.CUSTOMER_SKETCHES).collect()
    assert len(sketch_row.customers) < 9000
