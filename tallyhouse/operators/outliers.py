"""Per-bank z-score outlier detection for transaction amounts."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import timestamp_literal
from tallyhouse.functions.grades import STATISTICAL_OUTLIER
from tallyhouse.functions.moments import MOMENT_COLUMNS, Moments
from tallyhouse.operators.cleaning import deduplicate_transactions
from tallyhouse.operators.lookup import Lookup
from tallyhouse.settings import DEFAULT_SETTINGS, ProcessingSettings
from tallyhouse.sources.scratch import materialize


def amount_moments(settings: ProcessingSettings = DEFAULT_SETTINGS) -> Moments:
    """Return the sample moments of ``amount`` used for outlier detection."""
    return Moments("amount", sample=True, scale=settings.currency_precision)


def compute_amount_thresholds(
    partial_sums_df: DataFrame,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
    batch: Sequence[str] = (),
) -> Lookup:
    """Compute the count, mean, sample standard deviation and outlier bounds of each bank's amounts.

    ``partial_sums_df`` holds partial :func:`amount_moments` aggregates at any granularity. The
    exact arithmetic runs once per bank, leaving two comparisons per transaction. The lookup is
    empty when outlier removal is disabled.
    """
    scale = settings.currency_precision
    z_threshold = settings.outlier_threshold
    moments = amount_moments(settings)
    stats_df = (
        partial_sums_df.filter(F.lit(settings.remove_outliers))
        .groupBy(*batch, "bank_id")
        .agg(*(F.sum(name).alias(name) for name in MOMENT_COLUMNS))
        .withColumns({"mean": moments.mean(), "deviation": moments.deviation()})
    )
    money_type = f"decimal(18,{scale})"

    def rounded_bound(sign: int) -> Column:
        return F.expr(
            f"try_cast(mean + {sign * z_threshold}D * deviation AS {money_type})"
        )

    def inclusive_bound(name: str, sign: int) -> Column:
        tightened = F.expr(
            f"CAST({name} - CAST('{sign}e-{scale}' AS {money_type}) AS {money_type})"
        )
        exceeds_threshold = replace(moments, value=name).beyond(z_threshold)
        return F.when(exceeds_threshold, tightened).otherwise(F.col(name))

    bound_signs = {"lowest_usual": -1, "highest_usual": 1}
    thresholds_df = (
        stats_df.withColumns(
            {name: rounded_bound(sign) for name, sign in bound_signs.items()}
        )
        .withColumns(
            {name: inclusive_bound(name, sign) for name, sign in bound_signs.items()}
        )
        .select(*batch, "bank_id", "n", "mean", "deviation", *bound_signs)
    )
    return Lookup(thresholds_df, [*batch, "bank_id"], weight="n")


def mark_outliers(
    transactions: DataFrame,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Add ``amount_zscore`` and ``is_outlier``, scored in one pass against all of a bank's rows.

    The input is materialized because it is read twice; pass only the required columns.
    """
    materialized_df = materialize(transactions)
    thresholds = _materialize_thresholds(materialized_df, settings, batch)
    marked_df = apply_thresholds(materialized_df, thresholds)
    # Each downstream consumer recomputes the join, which is too expensive if it needs a shuffle.
    return marked_df if thresholds.is_small else materialize(marked_df)


def find_outliers(
    cleaned_df: DataFrame,
    now: datetime,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the outliers among cleaned transactions that may still contain duplicates.

    Duplicates all get the same outlier flag, so only outliers are shuffled with all their columns.
    """
    marked_df = apply_thresholds(
        cleaned_df,
        _materialize_thresholds(
            deduplicate_transactions(cleaned_df, settings), settings
        ),
    )
    return build_outlier_records(
        deduplicate_transactions(marked_df.filter("is_outlier"), settings), now
    )


def build_outlier_records(marked_df: DataFrame, now: datetime) -> DataFrame:
    """Return the rows marked as outliers, with an anomaly type and detection timestamp."""
    labels = {
        "anomaly_type": F.lit(STATISTICAL_OUTLIER),
        "detected_at": timestamp_literal(now),
    }
    return (
        marked_df.filter("is_outlier").drop("is_outlier", "copies").withColumns(labels)
    )


def exclude_outliers(marked_df: DataFrame) -> DataFrame:
    """Filter out the transactions marked as outliers."""
    return marked_df.filter("NOT is_outlier").drop(
        "is_outlier", "amount_zscore", "copies"
    )


def apply_thresholds(df: DataFrame, thresholds: Lookup) -> DataFrame:
    """Add ``amount_zscore`` and ``is_outlier`` via a join; a window would put a bank in one task."""
    return thresholds.attach(df).selectExpr(
        *(f"`{name}`" for name in df.columns),
        "try_divide(abs(amount - mean), deviation) AS amount_zscore",
        "coalesce(amount < lowest_usual OR amount > highest_usual, false) AS is_outlier",
    )


def _materialize_thresholds(
    transactions: DataFrame, settings: ProcessingSettings, batch: Sequence[str] = ()
) -> Lookup:
    moment_terms_df = transactions.withColumns(amount_moments(settings).terms())
    return compute_amount_thresholds(moment_terms_df, settings, batch)
