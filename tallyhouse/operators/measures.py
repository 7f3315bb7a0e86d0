"""Dashboard measures. Chart filters are expressed as period or grouping arguments.

Pass only the bank-days of registered banks, as shown on the dashboard. Measures that take ``by``
return rows for each value of that column, plus system-wide rows.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.functions.calendar import calendar_attributes, day_name, month_start
from tallyhouse.functions.grades import market_segment
from tallyhouse.functions.money import HALF_UP, mean, divide_rounded, ratio
from tallyhouse.operators.constraints import filter_registered_banks
from tallyhouse.operators.dashboard import ROUNDED_SCORE_EXPR
from tallyhouse.operators.ordering import filter_top_ranked, with_ranks
from tallyhouse.periods import ALL_TIME, Period

CORE_MEASURES = (
    "total_volume",
    "total_transactions",
    "total_customers",
    "avg_transaction_value",
    "avg_data_quality",
    "active_banks",
)
DATE_HIERARCHY = {
    "year": "year",
    "quarter": "quarter",
    "month": "month",
    "week": "week_number",
}
DIMENSIONS = (
    "bank_id",
    "bank_name",
    "market_segment",
    "transaction_date",
    "day_name",
    "month",
)


def filter_bank_days(
    bank_days: DataFrame,
    period: Period = ALL_TIME,
    banks: Collection[str] | None = None,
) -> DataFrame:
    """Filter bank-days to a period and, optionally, to the given banks."""
    in_period = bank_days.filter(period.contains())
    return (
        in_period if banks is None else in_period.filter(F.col("bank_id").isin(*banks))
    )


def compute_core_measures(
    bank_days: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the six core measures for each named grouping set.

    ``grain`` identifies a row's grouping set, and columns outside that set are null. Rows are
    pre-aggregated by bank and all grouping columns, so pass grouping sets of similar granularity.
    """
    columns = list(dict.fromkeys(name for names in grains.values() for name in names))
    grain_cases = " ".join(
        f"WHEN {' AND '.join(f'grouping({c}) = {int(c not in names)}' for c in columns) or 'true'}"
        f" THEN '{grain}'"
        for grain, names in grains.items()
    )
    input_exprs = {
        "volume": "total_volume",
        "transactions": "transaction_count",
        "customers": "unique_customers",
        "score_sum": ROUNDED_SCORE_EXPR,
        "scores": "int(data_quality_score IS NOT NULL)",
    }
    if all("transaction_date" in names for names in grains.values()):
        # Skip pre-aggregation: there is already one row per bank and date.
        partials = bank_days.withColumns({n: F.expr(e) for n, e in input_exprs.items()})
        bank_count = "count(*)"
    else:
        sums = (F.expr(f"sum({expr}) AS {name}") for name, expr in input_exprs.items())
        partials = bank_days.groupBy(*dict.fromkeys(["bank_id", *columns])).agg(*sums)
        bank_count = "count(DISTINCT bank_id)"
    measures = partials.groupingSets(
        [list(names) for names in grains.values()], *columns
    ).agg(
        F.expr(f"CASE {grain_cases} END AS grain"),
        F.expr("CAST(sum(volume) AS decimal(25,2)) AS total_volume"),
        F.expr("sum(transactions) AS total_transactions"),
        F.expr("sum(customers) AS total_customers"),
        ratio("sum(volume)", "sum(transactions)").alias("avg_transaction_value"),
        ratio("sum(score_sum)", "sum(scores)").alias("avg_data_quality"),
        F.expr(f"{bank_count} AS active_banks"),
    )
    return measures.selectExpr("grain", "* EXCEPT (grain)")


def aggregate_by_dimension(bank_days: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the core measures for registered banks, overall and per dimension member."""
    banks = profiles.select(
        "bank_id", "bank_name", market_segment().alias("market_segment")
    )
    enriched = bank_days.join(banks, "bank_id").withColumns(
        {
            "day_name": day_name("transaction_date"),
            "month": month_start("transaction_date"),
        }
    )
    coarse_grains = {"all": [], **{name: [name] for name in DIMENSIONS}}
    grain_groups = [
        {"transaction_date": coarse_grains.pop("transaction_date")},
        coarse_grains,
    ]
    measures = union_all(
        compute_core_measures(enriched, grains) for grains in grain_groups
    )
    member = f"coalesce({', '.join(f'string({name})' for name in DIMENSIONS)}, 'all') AS member"
    formatted = measures.withColumn("month", F.date_format("month", "yyyy-MM"))
    return formatted.selectExpr("grain AS dimension", member, *CORE_MEASURES)


def aggregate_by_date_hierarchy(bank_days: DataFrame) -> DataFrame:
    """Compute the core measures by year, quarter, month, week and day. Weeks split at month end."""
    columns = list(DATE_HIERARCHY.values())
    levels = {
        level: columns[:depth] for depth, level in enumerate(DATE_HIERARCHY, start=1)
    }
    calendar_cols = calendar_attributes("transaction_date")
    period_measures = compute_core_measures(
        bank_days.withColumns(calendar_cols), levels
    )
    daily_measures = compute_core_measures(
        bank_days, {"day": ["transaction_date"]}
    ).withColumns(calendar_cols)
    return union_all([period_measures, daily_measures]).selectExpr(
        "grain AS level", *columns, "transaction_date", *CORE_MEASURES
    )


def month_over_month(bank_days: DataFrame, by: str = "bank_id") -> DataFrame:
    """Compare each month's volume with the previous calendar month's, which is null if missing."""
    volume = F.expr("CAST(sum(total_volume) AS decimal(25,2)) AS monthly_volume")
    with_month = bank_days.withColumn("month_start", month_start("transaction_date"))
    previous_month_window = (
        Window.partitionBy("scope", by)
        .orderBy(F.expr("year(month_start) * 12 + month(month_start)"))
        .rangeBetween(-1, -1)
    )
    delta = "CAST(monthly_volume - coalesce(previous_volume, 0) AS decimal(25,2))"
    growth_pct = divide_rounded("100 * volume_delta", "previous_volume", HALF_UP, 1)
    return (
        _aggregate_with_overall(with_month, by, ["month_start"], volume)
        .withColumn(
            "previous_volume", F.max("monthly_volume").over(previous_month_window)
        )
        .withColumn("volume_delta", F.expr(delta))
        .withColumn("growth", ratio("volume_delta", "previous_volume"))
        .withColumn(
            "growth_text", F.coalesce(F.concat(growth_pct, F.lit("%")), F.lit("0.0%"))
        )
    )


def weekend_effect(bank_days: DataFrame, by: str = "bank_id") -> DataFrame:
    """Compute the relative difference of mean weekend volume from mean weekday volume.

    The effect is -1 when the ratio of the means is undefined.
    """
    weekend = "IF(weekday(transaction_date) >= 5, total_volume, NULL)"
    weekday = "IF(weekday(transaction_date) < 5, total_volume, NULL)"
    # Cross-multiply in decimal arithmetic so that equal means give exactly 1.
    mean_ratio = ratio(
        f"sum({weekend}) * count({weekday})", f"sum({weekday}) * count({weekend})"
    )
    return _aggregate_with_overall(
        bank_days,
        by,
        [],
        mean(weekend).alias("weekend_avg"),
        mean(weekday).alias("weekday_avg"),
        (F.coalesce(mean_ratio, F.lit(0.0)) - 1).alias("weekend_effect"),
    )


def moving_average(
    bank_days: DataFrame, by: str = "bank_id", days: int = 7
) -> DataFrame:
    """Compute the mean bank-day volume over a trailing window of ``days`` calendar days."""
    sums = [F.expr("sum(total_volume) AS volume"), F.expr("count(*) AS rows")]
    if by == "bank_id":
        group_totals = bank_days.selectExpr("*", "total_volume AS volume", "1L AS rows")
    else:
        group_totals = bank_days.groupBy(by, "transaction_date").agg(*sums)
    system_totals = bank_days.groupBy(
        F.lit("system").alias("scope"), "transaction_date"
    ).agg(*sums)
    date_window = Window.partitionBy("scope", by).orderBy(
        F.unix_date("transaction_date")
    )
    trailing_window = date_window.rangeBetween(1 - days, 0)
    return (
        union_all(
            [group_totals.withColumn("scope", F.lit(_scope_name(by))), system_totals]
        )
        .withColumns(
            {name: F.sum(name).over(trailing_window) for name in ("volume", "rows")}
        )
        .select(
            "scope",
            by,
            "transaction_date",
            F.expr("rows AS rows_in_period"),
            ratio("volume", "rows").alias("volume_7day_ma"),
        )
    )


def flag_top_banks(
    bank_days: DataFrame, profiles: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank registered banks by volume and flag the ``top_n`` highest with 1, including ties."""
    ranked = with_ranks(
        _sum_volume_by_bank(bank_days, profiles), volume_rank="bank_volume"
    )
    return ranked.withColumn("is_top_bank", F.expr(f"int(volume_rank <= {top_n})"))


def drill_into_top_banks(
    bank_days: DataFrame,
    profiles: DataFrame,
    period: Period,
    banks: Collection[str] | None = None,
    top_n: int = 5,
) -> DataFrame:
    """Return daily rows for the selection's top banks, with running volume and daily share."""
    filtered = filter_bank_days(bank_days, period, banks)
    top_banks = filter_top_ranked(
        _sum_volume_by_bank(filtered, profiles), "bank_volume", top_n, "volume_rank"
    )
    daily_totals = (
        filter_registered_banks(filtered, profiles)
        .groupBy("transaction_date")
        .agg(F.expr("sum(total_volume) AS day_volume"))
    )
    running_window = Window.partitionBy("bank_id").orderBy("transaction_date")
    return (
        filtered.join(top_banks, "bank_id")
        .join(daily_totals, "transaction_date")
        .select(
            "bank_id",
            "transaction_date",
            "bank_name",
            "volume_rank",
            "total_volume",
            F.expr("bigint(transaction_count) AS transaction_count"),
            F.sum("total_volume")
            .over(running_window)
            .cast("decimal(25,2)")
            .alias("running_volume"),
            ratio("total_volume", "day_volume").alias("share_of_day"),
        )
    )


def _sum_volume_by_bank(bank_days: DataFrame, profiles: DataFrame) -> DataFrame:
    volume = F.expr("CAST(sum(total_volume) AS decimal(25,2)) AS bank_volume")
    totals = bank_days.groupBy("bank_id").agg(volume)
    return profiles.select("bank_id", "bank_name").join(totals, "bank_id")


def _scope_name(by: str) -> str:
    return by.removesuffix("_id")


def _aggregate_with_overall(
    df: DataFrame, by: str, key: list[str], *aggregates: Column
) -> DataFrame:
    scope = F.expr(f"IF(grouping({by}) = 1, 'system', '{_scope_name(by)}') AS scope")
    grouped = df.groupingSets([[by, *key], key], by, *key).agg(*aggregates, scope)
    return grouped.selectExpr("scope", "* EXCEPT (scope)")
