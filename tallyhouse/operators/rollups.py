"""Aggregate cleaned transactions to one row per bank and calendar day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType

from tallyhouse.frames import conform_to_schema
from tallyhouse.functions.calendar import utc_day
from tallyhouse.functions.grades import ALL_TYPES
from tallyhouse.functions.moments import Moments
from tallyhouse.functions.money import HALF_EVEN, divide_rounded, rounded_mean
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import exact_median
from tallyhouse.sources.scratch import materialize

_INPUT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_type",
    "amount",
    "units",
)
_STATISTICS_SCHEMA = """
    bank_id string, transaction_date date, total_volume decimal(25,2), transaction_count bigint,
    avg_transaction_value decimal(15,2), std_transaction_value decimal(15,2),
    median_transaction_value decimal(15,2), min_transaction_value decimal(15,2),
    max_transaction_value decimal(15,2), unique_customers bigint, unique_transaction_ids bigint"""
_RATIOS_SCHEMA = (
    "avg_transactions_per_customer decimal(15,2), avg_value_per_customer decimal(25,2)"
)


def truncate_to_day(transactions: DataFrame) -> DataFrame:
    """Truncate ``transaction_date`` to its UTC calendar day."""
    return transactions.withColumn("transaction_date", utc_day("transaction_date"))


def compute_daily_totals(transactions: DataFrame) -> DataFrame:
    """Compute the volume, count and mean per bank-day needed for rankings, in a single shuffle."""
    return (
        truncate_to_day(transactions)
        .groupBy("bank_id", "transaction_date")
        .agg(
            F.expr("bround(sum(amount), 2) AS total_volume"),
            F.expr("count(*) AS transaction_count"),
            rounded_mean("amount", HALF_EVEN).alias("avg_transaction_value"),
        )
    )


def compute_daily_statistics(
    transactions: DataFrame,
    batch: Sequence[str] = (),
    crowded_from: int = 10_000,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute all measures per bank-day, with exact medians and distinct counts, rounded half-even.

    Bank-days with at least ``crowded_from`` transactions are treated as skewed and aggregated
    across tasks, which takes several shuffles. All others need a single shuffle. To skip counting
    rows per bank-day, pass ``sizes`` with approximate counts in a ``crowd`` column.
    ``transaction_type_breakdown`` is included only if the input has a ``transaction_type`` column.
    """
    keys = [*batch, "transaction_date", "bank_id"]
    scale = transactions.schema["amount"].dataType.scale
    moments = Moments("amount", sample=True, scale=scale)
    has_types = "transaction_type" in transactions.columns
    aggs = [
        *moments.aggregates(),
        F.expr("min(amount) AS min_transaction_value"),
        F.expr("max(amount) AS max_transaction_value"),
        *([_type_breakdown()] if has_types else []),
    ]
    df = truncate_to_day(transactions).withColumn(
        "units", F.expr(f"bigint(amount * {10**scale})")
    )
    if sizes is None:
        sizes = df.groupBy(*keys).agg(F.expr("count(*) AS crowd"))
    skewed_keys = Lookup(sizes.filter(f"crowd >= {crowded_from}"), keys, weight="crowd")
    if skewed_keys.size:
        df = skewed_keys.attach(df)
        non_skewed_stats_df = _aggregate_single_shuffle(
            df.filter("crowd IS NULL"), keys, aggs
        )
        required_cols = [
            name for name in df.columns if name in (*keys, *_INPUT_COLUMNS)
        ]
        skewed_df = materialize(df.filter("crowd IS NOT NULL").select(*required_cols))
        daily_df = non_skewed_stats_df.unionByName(
            _aggregate_skewed(skewed_df, keys, aggs)
        )
    else:
        daily_df = _aggregate_single_shuffle(df, keys, aggs)
    measures = {
        "total_volume": divide_rounded("sum_units", f"{10**scale}", HALF_EVEN),
        "transaction_count": F.col("n"),
        "avg_transaction_value": moments.rounded_mean(HALF_EVEN),
        "std_transaction_value": moments.rounded_deviation(HALF_EVEN),
        "median_transaction_value": divide_rounded(
            "median_units", f"{10**scale}", HALF_EVEN
        ),
    }
    schema_parts = [
        f"{name} {dtype}" for name, dtype in transactions.dtypes if name in batch
    ]
    schema_parts += [
        _STATISTICS_SCHEMA,
        *(["transaction_type_breakdown string"] if has_types else []),
        _RATIOS_SCHEMA,
    ]
    stats_df = fill_undefined_and_round(
        with_customer_ratios(daily_df.withColumns(measures))
    )
    return conform_to_schema(stats_df, ", ".join(schema_parts))


def with_customer_ratios(bank_days: DataFrame) -> DataFrame:
    """Add transactions and volume per customer; both are null for days with no customers."""
    numerators = {
        "avg_transactions_per_customer": "transaction_count",
        "avg_value_per_customer": "total_volume",
    }
    return bank_days.withColumns(
        {
            name: divide_rounded(total, "unique_customers", HALF_EVEN)
            for name, total in numerators.items()
        }
    )


def fill_undefined_and_round(df: DataFrame) -> DataFrame:
    """Replace null, NaN and infinite numbers with 0, and round the rest half-even to 2 decimals."""
    fill_exprs = {}
    for field in df.schema:
        column = f"`{field.name}`"
        if isinstance(field.dataType, DoubleType | FloatType):
            fill_exprs[field.name] = (
                f"IF(abs({column}) < double('inf'), bround({column}, 2), 0)"
            )
        elif isinstance(field.dataType, IntegralType):
            fill_exprs[field.name] = f"coalesce({column}, 0)"
        elif isinstance(field.dataType, NumericType):
            fill_exprs[field.name] = f"coalesce(bround({column}, 2), 0)"
    return df.withColumns({name: F.expr(expr) for name, expr in fill_exprs.items()})


def _aggregate_single_shuffle(
    df: DataFrame, keys: list[str], aggs: list[Column]
) -> DataFrame:
    daily_df = (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(
            *aggs,
            F.expr("bigint(size(collect_set(customer_id))) AS unique_customers"),
            F.expr(
                "bigint(size(collect_set(transaction_id))) AS unique_transaction_ids"
            ),
            F.expr("sort_array(collect_list(units)) AS ascending"),
        )
    )
    median_expr = "(ascending[(n - 1) div 2] + ascending[n div 2]) / 2 AS median_units"
    return daily_df.selectExpr("* EXCEPT (ascending)", median_expr)


def _aggregate_skewed(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    # Count distinct IDs separately so their shuffle doesn't carry empty buffers for ``aggs``.
    distinct_counts_df = df.groupBy(*keys).agg(
        F.expr("count(DISTINCT customer_id) AS unique_customers"),
        F.expr("count(DISTINCT transaction_id) AS unique_transaction_ids"),
    )
    medians_df = exact_median(df, keys, "units", "median_units")
    return (
        df.groupBy(*keys)
        .agg(*aggs)
        .join(distinct_counts_df, keys)
        .join(medians_df, keys)
    )


def _type_breakdown() -> Column:
    map_args = ", ".join(
        f"'{t}', count_if(transaction_type = '{t}')" for t in sorted(ALL_TYPES)
    )
    nonzero_counts = f"map_filter(map({map_args}), (name, seen) -> seen > 0)"
    return F.expr(f"to_json({nonzero_counts}) AS transaction_type_breakdown")
