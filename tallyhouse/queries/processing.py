"""Queries that clean, score and aggregate raw transactions and uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import conform_to_schema, create_literal_df
from tallyhouse.operators import outliers, quality, reports, rollups, uploads
from tallyhouse.plans import processing
from tallyhouse.queries.snapshot import NOW, TODAY, Snapshot
from tallyhouse.sources.scratch import new_scratch_path


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions that pass all cleaning rules, with values cast and trimmed."""
    return Snapshot(spark, folder).cleaned()


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate cleaned transactions, keeping the first record and an occurrence count."""
    return Snapshot(spark, folder).distinct()


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions more than three standard deviations from their bank's mean amount."""
    return outliers.find_outliers(Snapshot(spark, folder).cleaned(), NOW)


def process_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Process all raw transactions as one batch and return the published bank-days."""
    raw = Snapshot(spark, folder).raw()
    processed = processing.process_batch(raw, new_scratch_path(spark, "processed"), NOW)
    return processed.bank_days.drop("processed_at")


def raw_to_top_banks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute last week's top five banks directly from raw transactions."""
    deduped = (
        Snapshot(spark, folder)
        .distinct()
        .select("bank_id", "amount", "transaction_date")
    )
    valid = outliers.exclude_outliers(outliers.mark_outliers(deduped))
    return reports.top_banks(rollups.compute_daily_totals(valid), TODAY)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the data quality report for all raw transactions."""
    raw = Snapshot(spark, folder).raw()
    return create_literal_df(
        spark,
        [processing.report_quality(raw, new_scratch_path(spark, "quality"), NOW)],
        """total_records bigint, valid_records bigint, null_records bigint, invalid_amounts bigint,
        duplicate_records bigint, quality_score decimal(5,2), quality_level string,
        anomaly_count bigint, processing_timestamp timestamp""",
    )


def rejected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid raw transactions and return each with the first rule it failed."""
    raw = Snapshot(spark, folder).raw()
    rejected = processing.quarantine_rejected(
        raw, new_scratch_path(spark, "quarantine"), NOW
    )
    return rejected.drop("transaction_type", "description")


def cleaning_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input, failed and passed rows for each cleaning rule."""
    return quality.compute_cleaning_counts(Snapshot(spark, folder).raw(), NOW)


def bank_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute data quality counts and a score per bank and day."""
    return quality.build_bank_scorecard(Snapshot(spark, folder).raw(), NOW)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, blank and unparsable values in each raw column."""
    return quality.profile_nulls(Snapshot(spark, folder).raw())


def reused_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find transaction IDs assigned to more than one distinct transaction."""
    return quality.find_reused_ids(Snapshot(spark, folder).cleaned())


def validate_upload_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each uploaded file has the required columns and at least one record."""
    files = Snapshot(spark, folder).table("upload_files")
    return uploads.describe_files(uploads.split_files(files))


def append_upload_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the records from all valid uploads into one raw table."""
    files = Snapshot(spark, folder).table("upload_files")
    return processing.combine_uploads(files, new_scratch_path(spark, "uploads"))


def process_upload_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Process each upload as a separate batch and return its quality report and totals."""
    files = Snapshot(spark, folder).table("upload_files")
    return conform_to_schema(
        processing.process_uploads(files, new_scratch_path(spark, "uploads"), NOW),
        """upload_id bigint, total_records bigint, valid_records bigint, null_records bigint,
        invalid_amounts bigint, duplicate_records bigint, anomaly_count bigint,
        quality_score decimal(5,2), quality_level string, bank_days bigint,
        valid_volume decimal(25,2)""",
    )
