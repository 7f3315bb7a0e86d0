"""Light cleaning, per-file rollups and load audits for the banks' daily files.

The daily load normalizes less than full processing: it does not trim IDs, round amounts or
deduplicate. It is stricter about dates: one unparseable date on a kept row fails the whole file.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import evaluate_once, schema_of, conform_to_schema, union_all
from tallyhouse.functions import unrounded
from tallyhouse.functions.calendar import utc_day, utc_hour_start
from tallyhouse.functions.grades import LOW_QUALITY_SCORE, quality_level
from tallyhouse.functions.money import HALF_EVEN, mean, percentage, divide_rounded
from tallyhouse.functions.parsing import (
    is_amount_in_range,
    parse_amount,
    parse_timestamp,
    trim_whitespace,
)
from tallyhouse.periods import Period
from tallyhouse.settings import DEFAULT_SETTINGS, ProcessingSettings
from tallyhouse.sources.csv_files import FEED_SCHEMA, ROLLUP_SCHEMA
from tallyhouse.sources.scratch import materialize

BANK_DAY_KEY = ["bank_id", "transaction_date"]
# The percentage of valid records that a day's loads should exceed.
QUALITY_TARGET = 95

_PARSED_COLUMNS = ("amount", "transaction_date", "created_at")


def parse_feed(
    feed: DataFrame, settings: ProcessingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse every record into typed columns and add the ``kept`` and ``broken_date`` flags."""
    raw = feed.selectExpr(
        "file_date",
        *(f"nullif({name}, '') AS {name}" for name in schema_of(FEED_SCHEMA).names),
        *(f"{name} AS sent_{name}" for name in _PARSED_COLUMNS),
    )
    trimmed = raw.withColumns(
        {
            "amount": trim_whitespace("amount"),
            "date_text": trim_whitespace("transaction_date"),
            "created_text": trim_whitespace("created_at"),
        }
    )
    parsed = evaluate_once(
        trimmed,
        amount=parse_amount("amount"),
        transaction_date=parse_timestamp("date_text"),
        created_at=parse_timestamp("created_text"),
    )
    is_complete = F.expr(
        "bank_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL"
    )
    in_range = is_amount_in_range("amount", settings.min_amount, settings.max_amount)
    return (
        parsed.withColumn("kept", is_complete & in_range)
        .withColumn("transaction_date", utc_day("transaction_date"))
        .selectExpr(
            "* EXCEPT (amount, date_text, created_text)",
            "IF(kept, amount, NULL) AS amount",
            """kept AND (date_text IS NOT NULL AND transaction_date IS NULL
                OR created_text IS NOT NULL AND created_at IS NULL) AS broken_date""",
        )
    )


def restore_raw_values(records: DataFrame) -> DataFrame:
    """Replace the parsed columns with the raw strings from the source file."""
    return records.withColumns(
        {name: F.col(f"sent_{name}") for name in _PARSED_COLUMNS}
    )


def summarize_files(records: DataFrame) -> DataFrame:
    """Aggregate parsed records to one row per file, bank and day in a single pass.

    Dropped records are counted under a null bank and undated ones under a null date, so the result
    can feed both :func:`count_file_records` and :func:`build_file_rollups`.
    """
    key = ["file_date", *BANK_DAY_KEY]
    keyed = records.withColumns(
        {name: F.expr(f"IF(kept, {name}, NULL)") for name in BANK_DAY_KEY}
    )
    # Split each record into two rows: one to sum amounts by type, and one to count distinct
    # customers independently of type, since a customer can have several transaction types.
    stacked = keyed.selectExpr(
        *key,
        """stack(2, true, broken_date, IF(kept, transaction_type, NULL), amount, NULL,
            false, false, NULL, NULL, IF(kept, customer_id, NULL)
        ) AS (counts, broken_date, transaction_type, amount, customer_id)""",
    )
    stacked = unrounded.with_limbs(unrounded.with_parts(stacked))
    type_totals = stacked.groupBy(*key, "transaction_type").agg(
        F.expr("count_if(counts) AS rows_read"),
        F.expr("count_if(broken_date) AS broken_date_rows"),
        F.expr("count(amount) AS n"),
        *_sum_columns(*unrounded.PARTS),
        *unrounded.moment_sums(),
        F.expr("count(DISTINCT customer_id) AS unique_customers"),
    )
    entries = (
        "collect_list(IF(transaction_type IS NULL, NULL, struct(transaction_type, n)))"
    )
    daily_totals = type_totals.groupBy(*key).agg(
        *_sum_columns(*type_totals.columns[len(key) + 1 :]),
        F.expr(
            f"to_json(map_from_entries(sort_array({entries}))) AS transaction_type_breakdown"
        ),
    )
    return unrounded.with_sample_deviation(
        daily_totals, "n", "std_transaction_value"
    ).select(
        *key,
        "rows_read",
        "broken_date_rows",
        unrounded.total().alias("total_volume"),
        F.expr("n AS transaction_count"),
        unrounded.mean("n").alias("avg_transaction_value"),
        "std_transaction_value",
        "unique_customers",
        "transaction_type_breakdown",
    )


def count_file_records(summary: DataFrame) -> DataFrame:
    """Count each file's total, kept and unparseable-date rows, and add the percentage kept."""
    counts = summary.groupBy("file_date").agg(
        F.expr("sum(rows_read) AS rows_read"),
        F.expr("sum(transaction_count) AS rows_kept"),
        F.expr("sum(broken_date_rows) AS broken_date_rows"),
    )
    return counts.withColumn("data_quality_score", percentage("rows_kept", "rows_read"))


def build_file_rollups(summary: DataFrame) -> DataFrame:
    """Return bank-day rollups with their file's date and quality score, excluding failed files."""
    scores = count_file_records(summary).where("broken_date_rows = 0")
    bank_days = summary.where("transaction_date IS NOT NULL")
    # Broadcast the scores, which have only one row per file date.
    scored = bank_days.join(
        F.broadcast(scores.select("file_date", "data_quality_score")), "file_date"
    )
    return conform_to_schema(scored, f"{ROLLUP_SCHEMA}, file_date date")


def audit_files(records: DataFrame, expected_period: Period) -> DataFrame:
    """Report row counts and a status for each expected or received file.

    The status is MISSING, FAILED, LOW_QUALITY or OK.
    """
    conditions = {
        "rows_read": "kept IS NOT NULL",
        "rows_kept": "kept",
        "broken_date_rows": "broken_date",
        "late_rows": "kept AND transaction_date < file_date",
        "early_rows": "kept AND transaction_date > file_date",
    }
    status = f"""CASE WHEN rows_read = 0 THEN 'MISSING' WHEN broken_date_rows > 0 THEN 'FAILED'
        WHEN quality_score < {LOW_QUALITY_SCORE} THEN 'LOW_QUALITY' ELSE 'OK' END"""
    return (
        union_all(
            [records, expected_period.calendar(records.sparkSession, "file_date")]
        )
        .groupBy("file_date")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .withColumn("quality_score", percentage("rows_kept", "rows_read"))
        .withColumn("status", F.expr(status))
    )


def check_loaded_days(bank_days: DataFrame, expected_period: Period) -> DataFrame:
    """Mark each expected or stored date as FAIL (no bank-days), WARN (low mean score) or PASS."""
    meets_threshold = (
        f"sum(data_quality_score) >= {LOW_QUALITY_SCORE} * count(data_quality_score)"
    )
    status = f"CASE WHEN count(bank_id) = 0 THEN 'FAIL' WHEN {meets_threshold} THEN 'PASS' ELSE 'WARN' END"
    return (
        union_all(
            [
                bank_days,
                expected_period.calendar(bank_days.sparkSession, "transaction_date"),
            ]
        )
        .groupBy("transaction_date")
        .agg(
            F.count("bank_id").alias("record_count"),
            mean("data_quality_score").alias("avg_quality"),
            F.expr(f"{status} AS status"),
        )
    )


def compute_load_health(
    quality_log: DataFrame, target: int = QUALITY_TARGET
) -> DataFrame:
    """Summarize load outcomes per processing date and check whether quality exceeds ``target``.

    A load is the set of log entries for one date and bank, where a null bank is its own group.
    Its latest entry determines the outcome. The others are retries, which add only to the duration.
    """
    outcome = "struct(run_status, total_records_processed AS processed, valid_records AS valid)"
    loads = quality_log.groupBy("processing_date", "bank_id").agg(
        F.expr(f"max_by({outcome}, struct(processed_at, id)) AS final"),
        F.expr("count(*) - 1 AS retries"),
        F.expr("sum(processing_duration_seconds) AS duration_seconds"),
    )
    non_null_filter = (
        "FILTER (WHERE final.processed IS NOT NULL AND final.valid IS NOT NULL)"
    )
    processed = f"sum(final.processed) {non_null_filter}"
    valid = f"sum(final.valid) {non_null_filter}"
    score = divide_rounded(f"100BD * {valid}", processed, HALF_EVEN).cast(
        "decimal(15,2)"
    )
    margin = (
        f"(100BD * {valid} - {target}BD * {processed}) * nullif(sign({processed}), 0)"
    )
    return loads.groupBy("processing_date").agg(
        F.expr("count(*) AS loads"),
        *_sum_columns("retries"),
        F.expr("count_if(final.run_status = 'FAILED') AS failed_loads"),
        F.expr("count_if(final.run_status = 'PARTIAL') AS partial_loads"),
        F.expr(f"{processed} AS records_processed"),
        F.expr(f"{valid} AS valid_records"),
        score.alias("quality_score"),
        F.expr(f"{margin} > 0 AS meets_target"),
        *_sum_columns("duration_seconds"),
    )


def count_records_by_hour(records: DataFrame) -> DataFrame:
    """Count the records read and kept per UTC hour of ``created_at``."""
    return records.groupBy(utc_hour_start("created_at").alias("hour_start")).agg(
        F.expr("count(*) AS rows_read"), F.expr("count_if(kept) AS rows_kept")
    )


def with_quality_score(counts: DataFrame) -> DataFrame:
    """Add the quality score (percentage of records kept), quality level and low-quality flag."""
    return counts.withColumns(
        {
            "quality_score": percentage("rows_kept", "rows_read"),
            "quality_level": quality_level("rows_kept", "rows_read"),
            "is_low": F.expr(f"100 * rows_kept < {LOW_QUALITY_SCORE} * rows_read"),
        }
    )


def reconcile(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Break down each file's row count and volume by the outcome of loading into ``existing``."""
    file_totals = materialize(
        unrounded.with_parts(records)
        .groupBy("file_date", "kept", *BANK_DAY_KEY)
        .agg(
            F.expr("count(*) AS row_count"),
            *_sum_columns(*unrounded.PARTS),
            F.expr("bool_or(broken_date) AS broken_date"),
        )
    )
    failed_files = (
        file_totals.where("broken_date")
        .selectExpr("file_date", "true AS failed")
        .distinct()
    )
    rejection_reason = """CASE WHEN NOT kept THEN 'dropped' WHEN failed THEN 'file_failed'
        WHEN transaction_date IS NULL THEN 'undated' END"""
    # Broadcast the failed files, which have only one row per file date.
    flagged = file_totals.join(F.broadcast(failed_files), "file_date", "left")
    classified = flagged.withColumn("outcome", F.expr(rejection_reason))
    candidates = classified.where("outcome IS NULL")
    first_files = candidates.groupBy(*BANK_DAY_KEY).agg(
        F.min("file_date").alias("first_file")
    )
    existing_keys = existing.selectExpr(*BANK_DAY_KEY, "true AS is_stored")
    load_outcome = """CASE WHEN is_stored THEN 'already_stored'
        WHEN file_date > first_file THEN 'superseded' ELSE 'loaded' END"""
    resolved = (
        candidates.join(first_files, BANK_DAY_KEY)
        .join(existing_keys, BANK_DAY_KEY, "left")
        .withColumn("outcome", F.expr(load_outcome))
    )
    return (
        union_all([resolved, classified.where("outcome IS NOT NULL")])
        .groupBy("file_date", "outcome")
        .agg(*_sum_columns("row_count", *unrounded.PARTS))
        .select("file_date", "outcome", "row_count", unrounded.total().alias("volume"))
    )


def find_bank_id_collisions(feed: DataFrame) -> DataFrame:
    """Find bank IDs that collide when case, accents and trailing spaces are ignored."""
    variants = (
        feed.where("bank_id IS NOT NULL")
        .groupBy("bank_id")
        .agg(F.expr("count(*) AS row_count"))
        .transform(evaluate_once, folded_id=_strip_accents_upper(F.rtrim("bank_id")))
        .where("folded_id != ''")
    )
    variant_groups = variants.groupBy("folded_id").agg(
        F.expr("count(*) AS spellings"),
        F.expr("min_by(bank_id, struct(-row_count, bank_id)) AS main_id"),
    )
    return variants.join(variant_groups.where("spellings > 1"), "folded_id").selectExpr(
        "bank_id", "folded_id", "row_count", "spellings", "bank_id = main_id AS is_main"
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _strip_accents_upper(text: Column) -> Column:
    """Strip accents and uppercase the text. Uses a UDF because Spark cannot decompose Unicode."""

    @F.pandas_udf("string")
    def normalize_text(texts: pd.Series) -> pd.Series:
        def strip_combining_marks(decomposed: str) -> str:
            return "".join(
                c for c in decomposed if not unicodedata.category(c).startswith("M")
            )

        return texts.str.normalize("NFD").map(strip_combining_marks).str.upper()

    return normalize_text(text)
