"""Snapshot table readers, reference dates, and scratch copies for jobs that write data."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.frames import schema_of
from tallyhouse.operators import cleaning
from tallyhouse.operators.constraints import filter_registered_banks
from tallyhouse.periods import ALL_TIME, Period
from tallyhouse.sources.csv_files import (
    FEED_SCHEMA,
    ArrivingFiles,
    DatedFiles,
    get_landing_folder,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.replay import replay_in_order
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import CORE_TABLES, BANK_PROFILES, QUALITY_LOG, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import read_parquet_stream

TODAY = date(2025, 9, 30)
NOW = datetime(2025, 9, 30, 23, 59, 59, tzinfo=UTC)
THIS_MONTH = Period.month(2025, 9)
STORED_DAYS = Period(date(2024, 9, 1), TODAY)
FILE_DATES = Period(date(2025, 9, 27), date(2025, 10, 11))
LOAD_TIME = datetime(2025, 10, 2, 3, tzinfo=UTC)
DETECTION_TIME = datetime(2025, 10, 1, 2, tzinfo=UTC)

# Number of batches a table is split into for replay. The stream restarts for each batch.
WAVES = 2

TABLE_SCHEMAS = {
    "raw_transactions": cleaning.RAW_COLUMNS,
    "daily_feed": f"row_seq bigint, file_date date, {FEED_SCHEMA}",
    "upload_files": "upload_id bigint, file_name string, csv_text string",
    "profile_submissions": """
        submission_id bigint, submitted_at timestamp, bank_id string, bank_name string,
        bank_type string, headquarters_city string, headquarters_country string,
        established_year int, total_assets decimal(24,2), employee_count int, branch_count int,
        is_active boolean, risk_rating string, regulatory_tier string""",
    "daily_bank_aggregates": """
        id bigint, bank_id string, transaction_date date, total_volume decimal(15,2),
        transaction_count int, avg_transaction_value decimal(10,2),
        std_transaction_value decimal(10,2), unique_customers int,
        transaction_type_breakdown string, processed_at timestamp,
        data_quality_score decimal(5,2)""",
    "transaction_anomalies": """
        id bigint, transaction_date date, bank_id string, anomaly_type string,
        anomaly_severity string, actual_value decimal(15,2), expected_range_min decimal(15,2),
        expected_range_max decimal(15,2), z_score decimal(8,4), anomaly_description string,
        is_investigated boolean, investigation_notes string, resolved_at timestamp,
        detected_at timestamp, is_false_positive boolean""",
    "monthly_bank_summary": """
        id bigint, bank_id string, summary_year int, summary_month int, month_name string,
        total_monthly_volume decimal(18,2), total_monthly_transactions int,
        avg_daily_volume decimal(15,2), avg_daily_transactions decimal(10,2),
        unique_monthly_customers int, avg_transaction_value decimal(10,2),
        max_daily_volume decimal(15,2), min_daily_volume decimal(15,2),
        volume_volatility decimal(18,4), active_days_in_month int,
        avg_data_quality_score decimal(5,2), anomaly_count int""",
    "bank_profiles": BANK_PROFILES.columns,
    "data_quality_log": QUALITY_LOG.columns,
}

type StreamJob = Callable[[DataFrame | ArrivingFiles, Warehouse], StreamingQuery]


@dataclass(frozen=True)
class Snapshot:
    """Read access to a snapshot folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named table using its schema from ``TABLE_SCHEMAS``."""
        return self.spark.read.schema(schema_of(TABLE_SCHEMAS[name])).parquet(
            self._path(name)
        )

    def raw(self) -> DataFrame:
        """Read the raw transactions."""
        return self.table("raw_transactions")

    def cleaned(self) -> DataFrame:
        """Return the valid transactions, including duplicates."""
        return cleaning.clean_transactions(self.raw(), NOW)

    def distinct(self) -> DataFrame:
        """Deduplicate valid transactions, keeping the first occurrence. Outliers are included."""
        return cleaning.clean_and_deduplicate(self.raw(), NOW)

    def feed(self) -> DataFrame:
        """Read the records from all daily feed files."""
        return self.table("daily_feed")

    def bank_days(self) -> DataFrame:
        """Read the stored daily bank aggregates."""
        return self.table("daily_bank_aggregates")

    def profiles(self) -> DataFrame:
        """Read the bank profiles."""
        return self.table("bank_profiles")

    def anomalies(self) -> DataFrame:
        """Read the stored transaction anomalies."""
        return self.table("transaction_anomalies")

    def registered_bank_days(self) -> DataFrame:
        """Return the stored daily aggregates for banks that have a profile."""
        return filter_registered_banks(self.bank_days(), self.profiles())

    def warehouse(self, tables: Iterable[Table] = CORE_TABLES) -> Warehouse:
        """Seed a new scratch warehouse from the snapshot, with all five core tables by default."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        warehouse.adopt({table: self._path(table.name) for table in tables})
        return warehouse

    def landing(self, period: Period = ALL_TIME) -> DatedFiles:
        """Create a landing folder with the period's daily CSV files, rebuilt from feed records."""
        landing = get_landing_folder(
            self.spark, new_scratch_path(self.spark, "landing")
        )
        landing.write(self.feed().filter(period.contains("file_date")))
        return landing

    def replay_feed(self, job: StreamJob) -> Warehouse:
        """Replay the daily files through a streaming job and return the resulting warehouse."""
        warehouse = self.warehouse()
        landing = get_landing_folder(
            self.spark, new_scratch_path(self.spark, "landing")
        )
        for _ in landing.deliver(self.feed(), WAVES):
            job(landing.watch(), warehouse).awaitTermination()
        return warehouse

    def replay_table(self, name: str, order: str, job: StreamJob) -> Warehouse:
        """Replay a table in order through a streaming job and return the resulting warehouse."""
        warehouse = self.warehouse()
        landing = Folder(self.spark, new_scratch_path(self.spark, "landing"))
        for _ in replay_in_order(self.table(name), F.expr(order), landing, WAVES):
            stream = read_parquet_stream(
                self.spark, landing.path, TABLE_SCHEMAS[name], max_bytes=None
            )
            job(stream, warehouse).awaitTermination()
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def all_file_dates(landing: DatedFiles) -> Period:
    """Return the expected file date range, extended to cover all files in the landing folder."""
    dates = [FILE_DATES.first, FILE_DATES.last, *landing.dates()]
    return Period(min(dates), max(dates))
