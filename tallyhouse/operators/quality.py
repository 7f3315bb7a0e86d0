"""Data quality metrics, rejected rows and rejection reasons for raw batches."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.functions.calendar import timestamp_literal, utc_day
from tallyhouse.functions.grades import ALL_TYPES, quality_level
from tallyhouse.functions.money import percentage
from tallyhouse.functions.parsing import is_number, parse_timestamp, trim_whitespace
from tallyhouse.operators.cleaning import (
    DUPLICATE_KEY,
    OPTIONAL_COLUMNS,
    ROW_RULES,
    normalize_raw,
    clean_transactions,
    validate_rows,
    deduplicate_transactions,
    ensure_ingest_seq,
    get_rejected_rows,
)
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.outliers import (
    compute_amount_thresholds,
    amount_moments,
    apply_thresholds,
    mark_outliers,
    build_outlier_records,
)
from tallyhouse.settings import DEFAULT_SETTINGS, REQUIRED_COLUMNS, ProcessingSettings
from tallyhouse.sources.scratch import materialize

CLEANING_STEPS = (*ROW_RULES, "invalid_type", "duplicate", "outlier")


def count_defects(
    raw: DataFrame,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Count rows, null values, invalid amounts and duplicates per batch, using the raw strings.

    A row may contribute to more than one count.
    """
    required_cols = [name for name in settings.required_columns if name in raw.columns]
    null_count = " + ".join(f"int(`{name}` IS NULL)" for name in required_cols) or "0"
    key_counts_df = (
        normalize_raw(raw)
        .groupBy(*batch, *DUPLICATE_KEY)
        .agg(
            F.expr("count(*) AS total_records"),
            F.expr(f"sum({null_count}) AS null_records"),
        )
        .withColumn("readable", is_number(trim_whitespace("amount")))
        .selectExpr(
            *batch,
            "total_records",
            "null_records",
            "IF(readable, 0, total_records) AS invalid_amounts",
            "total_records - 1 AS duplicate_records",
        )
    )
    return _sum_counters(key_counts_df, batch)


@dataclass(frozen=True)
class QualityAssessment:
    """Validation results for all raw rows, backed by narrow, materialized tables.

    ``valid`` and ``outliers`` hold the deduplicated transactions. ``counts`` is a small table that,
    summed by bank, day and ``reason``, gives the number of raw rows (``copies``), distinct
    transactions (``n``), ``invalid_types`` and ``outliers``.
    """

    valid: DataFrame
    outliers: Lookup
    counts: DataFrame


def assess(
    raw: DataFrame,
    now: datetime,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
    batch: Sequence[str] = (),
    details: Sequence[str] = (),
) -> QualityAssessment:
    """Assess rows by deduplication key, keeping any ``details`` columns from each key's first row."""
    raw_type = "sent_transaction_type" if "transaction_type" in raw.columns else "NULL"
    day_start = (
        "timestamp_seconds(floor(unix_seconds(transaction_date) / 86400) * 86400)"
    )
    # Rejected rows are only counted, so drop their amount and time of day to form fewer groups.
    df = validate_rows(raw, now, settings).withColumns(
        {
            "amount": F.expr("IF(reason IS NULL, amount, NULL)"),
            "transaction_date": F.expr(
                f"IF(reason IS NULL, transaction_date, {day_start})"
            ),
        }
    )
    row_id_cols = (
        [] if settings.remove_duplicates else [F.col("ingest_seq").alias("own_row")]
    )
    deduplicated_df = df.groupBy(*DUPLICATE_KEY, *batch, "reason", *row_id_cols).agg(
        F.expr("min(ingest_seq) AS ingest_seq"),
        F.expr("count(*) AS copies"),
        F.expr(f"count_if({raw_type} NOT IN {ALL_TYPES}) AS invalid_types"),
        *(
            F.min_by(name, "ingest_seq").alias(name)
            for name in details
            if name in df.columns
        ),
    )
    materialized_df = materialize(deduplicated_df.drop("own_row"))
    day = utc_day("transaction_date").alias("day")
    count_aggs = (_sum_or_zero(name, name) for name in ("copies", "invalid_types"))
    by_day = materialized_df.groupBy(*batch, "bank_id", day, "reason")
    daily_df = materialize(
        by_day.agg(*amount_moments(settings).aggregates(), *count_aggs)
    )
    marked_df = apply_thresholds(
        materialized_df.filter("reason IS NULL"),
        compute_amount_thresholds(daily_df, settings, batch),
    )
    outlier_struct = F.struct("amount_zscore", "bank_id", day).alias("outlier_finding")
    join_keys = [*batch, "ingest_seq"]
    outliers = Lookup(
        marked_df.filter("is_outlier").select(*join_keys, outlier_struct), join_keys
    )
    outlier_counts_df = outliers.table.selectExpr(
        *batch, "outlier_finding.*", "1L AS outliers"
    )
    return QualityAssessment(
        marked_df.filter("NOT is_outlier"),
        outliers,
        union_all([daily_df, outlier_counts_df]).fillna(0),
    )


def build_quality_report(
    defects_df: DataFrame,
    assessment: QualityAssessment,
    now: datetime,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Return one row per batch with its counts, percentage of valid rows and quality level.

    ``defects_df`` is the output of :func:`count_defects`.
    """
    counts_df = assessment.counts.selectExpr(
        *batch, "n - outliers AS valid_records", "outliers AS anomaly_count"
    )
    totals_df = _sum_counters(
        union_all([defects_df, _sum_counters(counts_df, batch)]), batch
    )
    return totals_df.select(
        *batch,
        "total_records",
        "valid_records",
        "null_records",
        "invalid_amounts",
        "duplicate_records",
        percentage("valid_records", "greatest(total_records, 1)").alias(
            "quality_score"
        ),
        quality_level("valid_records", "total_records").alias("quality_level"),
        "anomaly_count",
        timestamp_literal(now).alias("processing_timestamp"),
    )


def profile_nulls(raw: DataFrame) -> DataFrame:
    """Return the null, blank and unparsable counts and the usable fraction per string column."""
    columns = [
        name for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS) if name in raw.columns
    ]
    is_unparsable = {
        "amount": ~is_number(F.col("amount")),
        "transaction_date": F.isnull(parse_timestamp("transaction_date")),
    }
    df = normalize_raw(raw).withColumns(
        {name: trim_whitespace(name) for name in columns}
    )
    df = df.withColumns(
        {f"bad_{n}": is_unparsable.get(n, F.lit(False)) for n in columns}
    )
    count_structs = ", ".join(
        f"""struct('{name}' AS column_name, count(*) AS total_rows,
            count_if({name} IS NULL) AS null_count, count_if({name} = '') AS blank_count,
            count_if({name} != '' AND bad_{name}) AS unparsable_count)"""
        for name in columns
    )
    usable_count = "total_rows - null_count - blank_count - unparsable_count"
    return (
        df.agg(F.expr(f"array({count_structs}) AS counts"))
        .select(F.inline("counts"))
        .withColumn("usable_share", F.expr(f"try_divide({usable_count}, total_rows)"))
    )


def find_rejected_rows(
    raw: DataFrame, now: datetime, settings: ProcessingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rejected raw rows unchanged, with ``reason`` and ``duplicate_of`` added.

    Rows that fail a row-level rule come directly from the scan. Duplicates and outliers are
    detected on the key columns alone, and full rows are fetched only for those.
    """
    raw = normalize_raw(ensure_ingest_seq(raw))
    join_keys = list(DUPLICATE_KEY) if settings.remove_duplicates else ["ingest_seq"]
    cleaned_df = materialize(
        clean_transactions(raw, now, settings).select(*DUPLICATE_KEY, "ingest_seq")
    )
    flagged_keys_df = (
        mark_outliers(deduplicate_transactions(cleaned_df, settings), settings)
        .filter("copies > 1 OR is_outlier")
        .selectExpr(*join_keys, "ingest_seq AS first_copy", "is_outlier", "copies")
    )
    reasons_df = (
        Lookup(flagged_keys_df, join_keys, weight="copies")
        .attach(cleaned_df)
        .filter("ingest_seq > first_copy OR is_outlier")
        .selectExpr(
            "ingest_seq",
            "IF(ingest_seq > first_copy, 'duplicate', 'outlier') AS reason",
            "nullif(first_copy, ingest_seq) AS duplicate_of",
        )
    )
    flagged_rows_df = Lookup(reasons_df, ["ingest_seq"]).fetch(raw)
    return union_all([get_rejected_rows(raw, now, settings), flagged_rows_df])


def get_full_outlier_records(
    raw: DataFrame,
    assessment: QualityAssessment,
    now: datetime,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return full, cleaned and labelled outlier records. ``raw`` needs the assessed ``ingest_seq``."""
    outliers_df = clean_transactions(
        assessment.outliers.fetch(normalize_raw(raw)), now, settings
    )
    outlier_exprs = ("outlier_finding.amount_zscore", "true AS is_outlier")
    return build_outlier_records(
        outliers_df.selectExpr("* EXCEPT (outlier_finding)", *outlier_exprs), now
    )


def compute_cleaning_counts(
    raw: DataFrame, now: datetime, settings: ProcessingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the input, failing and output rows of each cleaning step."""
    return count_rows_by_step(assess(raw, now, settings))


def count_rows_by_step(assessment: QualityAssessment) -> DataFrame:
    """Return the same counts as :func:`compute_cleaning_counts` from an existing assessment."""
    failure_exprs = {
        rule: f"IF(reason = '{rule}', copies, 0)" for rule in ROW_RULES
    } | {
        "invalid_type": "IF(reason IS NULL, invalid_types, 0)",
        "duplicate": "IF(reason IS NULL, copies - n, 0)",
        "outlier": "outliers",
    }
    totals_df = assessment.counts.agg(
        _sum_or_zero("copies", "all_rows"),
        *(_sum_or_zero(failure_exprs[rule], rule) for rule in CLEANING_STEPS),
    )
    steps, rows_in = [], "all_rows"
    for step, rule in enumerate(CLEANING_STEPS, start=1):
        # Invalid types are replaced, so that step drops no rows.
        rows_out = rows_in if rule == "invalid_type" else f"{rows_in} - {rule}"
        steps.append(f"{step}, '{rule}', {rows_in}, {rule}, {rows_out}")
        rows_in = rows_out
    output_cols = "step, rule, rows_in, rows_hit, rows_out"
    return totals_df.selectExpr(
        f"stack({len(steps)}, {', '.join(steps)}) AS ({output_cols})"
    )


def build_bank_scorecard(
    raw: DataFrame, now: datetime, settings: ProcessingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return record counts and a quality score per bank and day, including null banks and days."""
    count_exprs = {
        "total_records": "copies",
        "valid_records": "n - outliers",
        "null_records": "IF(reason = 'null_critical', copies, 0)",
        "invalid_records": "IF(reason != 'null_critical', copies, 0)",
        "duplicate_records": "IF(reason IS NULL, copies - n, 0)",
        "anomaly_records": "outliers",
    }
    bank_id = F.expr("nullif(bank_id, '') AS bank_id")
    return (
        assess(raw, now, settings)
        .counts.groupBy(bank_id, F.col("day").alias("processing_date"))
        .agg(*(_sum_or_zero(expr, name) for name, expr in count_exprs.items()))
        .withColumn("quality_score", percentage("valid_records", "total_records"))
        .withColumn("quality_level", quality_level("valid_records", "total_records"))
    )


def find_reused_ids(cleaned_df: DataFrame) -> DataFrame:
    """Return the transaction IDs shared by multiple distinct transactions.

    Deduplication ignores IDs, so downstream consumers cannot rely on these being unique.
    """
    ids_df = cleaned_df.filter("transaction_id IS NOT NULL").select(
        *DUPLICATE_KEY, "transaction_id"
    )
    return (
        ids_df.distinct()
        .groupBy("transaction_id")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("CAST(sum(amount) AS decimal(25,2)) AS total_volume"),
            F.expr("min(transaction_date) AS first_used_at"),
            F.expr("max(transaction_date) AS last_used_at"),
        )
        .filter("transactions > 1")
    )


def _sum_counters(counts_df: DataFrame, batch: Sequence[str]) -> DataFrame:
    count_cols = [name for name in counts_df.columns if name not in batch]
    return counts_df.groupBy(*batch).agg(
        *(_sum_or_zero(name, name) for name in count_cols)
    )


def _sum_or_zero(expr: str, alias: str) -> Column:
    return F.expr(f"coalesce(sum({expr}), 0) AS {alias}")
