"""Parse, validate and deduplicate raw transactions.

Raw rows have the required columns and optionally ``transaction_type``, ``description`` and
``ingest_seq``, the ingestion order. Other columns pass through. Where an operator takes ``batch``,
those columns split the rows into batches that are processed independently.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import evaluate_once
from tallyhouse.functions.calendar import timestamp_literal
from tallyhouse.functions.grades import ALL_TYPES, UNKNOWN_TYPE, first_match
from tallyhouse.functions.parsing import (
    is_amount_in_range,
    parse_amount,
    parse_timestamp,
    trim_whitespace,
)
from tallyhouse.settings import DEFAULT_SETTINGS, REQUIRED_COLUMNS, ProcessingSettings
from tallyhouse.sources.scratch import materialize

RAW_COLUMNS = """
    ingest_seq bigint, transaction_id string, bank_id string, customer_id string,
    transaction_type string, amount string, transaction_date string, description string"""
OPTIONAL_COLUMNS = ("transaction_type", "description")
# Spark takes its sort prefix from the first key column, so the most selective one comes first.
DUPLICATE_KEY = ("transaction_date", "amount", "customer_id", "bank_id")
ROW_RULES = (
    "null_critical",
    "bad_amount",
    "amount_range",
    "bad_date",
    "future_date",
    "empty_id",
)
DEFAULT_DESCRIPTION = "No description"

# Columns added during processing. Conflicting input columns are renamed to ``input_<name>``.
_ADDED_COLUMNS = (
    *("reason", "copies", "first_copy", "duplicate_of"),
    *(
        "n",
        "mean",
        "deviation",
        "lowest_usual",
        "highest_usual",
        "amount_zscore",
        "is_outlier",
    ),
    *(f"sent_{name}" for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)),
)


def get_schema_errors(
    raw: DataFrame, settings: ProcessingSettings = DEFAULT_SETTINGS
) -> list[str]:
    """Return the errors that prevent processing a batch, or an empty list if there are none."""
    missing = [name for name in settings.required_columns if name not in raw.columns]
    errors = [f"missing required columns: {', '.join(missing)}"] if missing else []
    return errors + (["the batch has no rows"] if raw.isEmpty() else [])


def ensure_ingest_seq(raw: DataFrame) -> DataFrame:
    """Add ``ingest_seq`` if missing, materializing the result so it is stable across scans."""
    if "ingest_seq" in raw.columns:
        return raw
    return materialize(raw.withColumn("ingest_seq", F.monotonically_increasing_id()))


def normalize_raw(raw: DataFrame) -> DataFrame:
    """Normalize raw rows for validation: ensure ``ingest_seq`` and string-typed required columns.

    Rows without an ``ingest_seq`` are numbered in file order.
    """
    if conflicting_cols := [
        name for name in raw.columns if name.lower() in _ADDED_COLUMNS
    ]:
        raw = raw.withColumnsRenamed(
            {name: f"input_{name}" for name in conflicting_cols}
        )
    dtypes = dict(raw.dtypes)
    updates = (
        {}
        if "ingest_seq" in dtypes
        else {"ingest_seq": F.monotonically_increasing_id()}
    )
    for name in REQUIRED_COLUMNS:
        if name not in dtypes:
            updates[name] = F.lit(None).cast("string")
        elif dtypes[name] == "timestamp":
            utc_expr = (
                f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * unix_seconds({name})"
            )
            updates[name] = F.expr(f"string({utc_expr})")
        elif dtypes[name] == "timestamp_ntz":
            updates[name] = F.expr(f"left(string({name}), 19)")
        elif dtypes[name] != "string":
            updates[name] = F.expr(f"string({name})")
    return raw.withColumns(updates) if updates else raw


def validate_rows(
    raw: DataFrame, now: datetime, settings: ProcessingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse each raw row where possible and add ``reason``, the first validation rule it fails.

    The original strings are preserved as ``sent_<column>``.
    """
    raw = normalize_raw(raw)
    columns = [
        name for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS) if name in raw.columns
    ]
    trimmed = raw.selectExpr(
        "*", *(f"{name} AS sent_{name}" for name in columns)
    ).withColumns(
        {name: trim_whitespace(name) for name in ("amount", "transaction_date")}
    )
    parsed = evaluate_once(
        trimmed,
        transaction_id=trim_whitespace("transaction_id"),
        bank_id=trim_whitespace("bank_id"),
        customer_id=trim_whitespace("customer_id"),
        amount=parse_amount("amount"),
        transaction_date=parse_timestamp("transaction_date"),
    )
    scale = settings.currency_precision
    type_expr = (
        f"IF(transaction_type IN {ALL_TYPES}, transaction_type, '{UNKNOWN_TYPE}')"
    )
    exprs = {
        "amount": f"try_cast(bround(amount, {scale}) AS decimal({13 + scale},{scale}))",
        "transaction_type": type_expr,
        "description": f"coalesce(description, '{DEFAULT_DESCRIPTION}')",
    }
    validated = parsed.withColumn("reason", _first_failed_rule(now, settings))
    return validated.withColumns(
        {name: F.expr(exprs[name]) for name in columns if name in exprs}
    )


def clean_transactions(
    raw: DataFrame, now: datetime, settings: ProcessingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return valid rows, typed, trimmed and with defaults filled in. Duplicates are kept."""
    raw = normalize_raw(raw)
    # The explicit bank_id null check stops later joins from pushing that filter into just one of
    # the branches that read these rows, so their plans stay identical and share a scan and shuffle.
    valid_df = validate_rows(raw, now, settings).filter(
        "reason IS NULL AND bank_id IS NOT NULL"
    )
    return valid_df.select(*(f"`{name}`" for name in raw.columns))


def get_rejected_rows(
    raw: DataFrame, now: datetime, settings: ProcessingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows :func:`clean_transactions` drops, with their raw values and ``reason``."""
    rejected_df = validate_rows(raw, now, settings).filter("reason IS NOT NULL")
    return rejected_df.selectExpr(*raw_column_exprs(normalize_raw(raw)), "reason")


def raw_column_exprs(raw: DataFrame) -> list[str]:
    """Return expressions that restore the raw columns from the output of :func:`validate_rows`."""
    typed = (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
    return [
        f"sent_{name} AS {name}" if name in typed else f"`{name}`"
        for name in raw.columns
    ]


def deduplicate_transactions(
    transactions: DataFrame,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Keep the first-ingested row of each transaction, with its occurrence count in ``copies``.

    Duplicates share the same bank, customer, amount and timestamp. This uses an aggregation rather
    than a window, so partial aggregation collapses heavily duplicated keys before the shuffle.
    """
    if not settings.remove_duplicates:
        return transactions.selectExpr("*", "1L AS copies")
    key_cols = [*DUPLICATE_KEY, *batch]
    value_cols = [
        name for name in transactions.columns if name not in (*key_cols, "ingest_seq")
    ]
    deduped_df = transactions.groupBy(*key_cols).agg(
        F.expr("min(ingest_seq) AS ingest_seq"),
        F.expr("count(*) AS copies"),
        *(F.expr(f"min_by(`{name}`, ingest_seq) AS `{name}`") for name in value_cols),
    )
    return deduped_df.select(*(f"`{name}`" for name in transactions.columns), "copies")


def clean_and_deduplicate(
    raw: DataFrame,
    now: datetime,
    settings: ProcessingSettings = DEFAULT_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Clean raw rows, then deduplicate them if enabled in the settings."""
    return deduplicate_transactions(
        clean_transactions(raw, now, settings), settings, batch
    )


def _first_failed_rule(now: datetime, settings: ProcessingSettings) -> Column:
    failure_conditions = {
        "null_critical": F.expr(
            "bank_id IS NULL OR customer_id IS NULL OR sent_amount IS NULL"
        ),
        "bad_amount": F.isnull("amount"),
        "amount_range": ~is_amount_in_range(
            "amount", settings.min_amount, settings.max_amount
        ),
        "bad_date": F.isnull("transaction_date"),
        "future_date": F.col("transaction_date") > timestamp_literal(now),
        "empty_id": F.expr("'' IN (transaction_id, bank_id, customer_id)"),
    }
    return first_match((failure_conditions[rule], rule) for rule in ROW_RULES)
