"""The warehouse's tables: their columns, keys, defaults and constraints."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import schema_of, conform_to_schema
from tallyhouse.sources.csv_files import FEED_SCHEMA

UNDATED_PARTITION = 0


@dataclass(frozen=True, eq=False)
class Table:
    """A table's declaration.

    ``dated_by`` is the date expression by whose month rows are stored, so that jobs read and
    rewrite only the months they touch. ``required``, ``max_lengths`` and ``allowed`` are checked
    by :mod:`tallyhouse.operators.constraints`.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    dated_by: str | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The declared columns."""
        return schema_of(self.columns)

    def month_key(self) -> Column:
        """A row's month as a number like 202509, or ``UNDATED``."""
        return F.expr(self._month_key)

    def in_months(self, months: Collection[int]) -> Column:
        """Whether a row falls in one of the months."""
        listed = ", ".join(map(str, sorted(months)))
        return F.expr(f"{self._month_key} IN ({listed})" if months else "false")

    def months_in(self, rows: DataFrame) -> set[int]:
        """The months that rows meant for this table fall in."""
        return {
            month for (month,) in rows.select(self.month_key()).distinct().collect()
        }

    def conform(self, rows: DataFrame) -> DataFrame:
        """Give rows exactly the declared columns and types; absent columns take their default."""
        absent = set(self.schema.names) - set(rows.columns)
        filled = rows.withColumns(
            {name: F.lit(self.defaults.get(name)) for name in absent}
        )
        return conform_to_schema(filled, self.columns)

    @property
    def _month_key(self) -> str:
        day = self.dated_by or "NULL"
        return f"coalesce(year({day}) * 100 + month({day}), {UNDATED_PARTITION})"


BANK_PROFILES = Table(
    name="bank_profiles",
    columns="""
        bank_id string, bank_name string, bank_type string, headquarters_city string,
        headquarters_country string, established_year int, total_assets decimal(20,2),
        employee_count int, branch_count int, is_active boolean, risk_rating string,
        regulatory_tier string, size_multiplier decimal(8,2), volatility decimal(4,3),
        created_at timestamp, updated_at timestamp""",
    key=("bank_id",),
    defaults={
        "bank_type": "Commercial",
        "headquarters_country": "Kenya",
        "is_active": True,
        "risk_rating": "Medium",
        "regulatory_tier": "Tier2",
    },
    required=("bank_id", "bank_name"),
    max_lengths={
        "bank_id": 50,
        "bank_name": 200,
        "headquarters_city": 100,
        "headquarters_country": 100,
    },
    allowed={
        "bank_type": ("Commercial", "Investment", "Community", "Online"),
        "risk_rating": ("Low", "Medium", "High"),
        "regulatory_tier": ("Tier1", "Tier2", "Tier3"),
    },
)

DAILY_BANK_AGGREGATES = Table(
    name="daily_bank_aggregates",
    columns="""
        id bigint, bank_id string, transaction_date date, total_volume decimal(25,2),
        transaction_count bigint, avg_transaction_value decimal(15,2),
        std_transaction_value decimal(15,2), median_transaction_value decimal(15,2),
        min_transaction_value decimal(15,2), max_transaction_value decimal(15,2),
        unique_customers bigint, unique_transaction_ids bigint, transaction_type_breakdown string,
        avg_transactions_per_customer decimal(15,2), avg_value_per_customer decimal(25,2),
        processed_at timestamp, data_quality_score decimal(5,2), file_date date,
        created_at timestamp, updated_at timestamp""",
    key=("transaction_date", "bank_id"),
    dated_by="transaction_date",
    required=("bank_id", "transaction_date", "total_volume", "transaction_count"),
    max_lengths={"bank_id": 50},
)

QUALITY_LOG = Table(
    name="data_quality_log",
    columns="""
        id bigint, processing_date date, bank_id string, total_records_processed bigint,
        valid_records bigint, invalid_records bigint, null_records bigint, duplicate_records bigint,
        anomaly_records bigint, quality_score decimal(5,2), quality_level string,
        processing_duration_seconds int, run_status string, error_message string,
        processed_at timestamp""",
    key=("processing_date", "bank_id"),
    dated_by="processing_date",
    defaults={"run_status": "SUCCESS"},
    required=("processing_date",),
    max_lengths={"bank_id": 50},
    allowed={
        "quality_level": ("EXCELLENT", "GOOD", "ACCEPTABLE", "POOR"),
        "run_status": ("SUCCESS", "FAILED", "PARTIAL"),
    },
)

ANOMALIES = Table(
    name="transaction_anomalies",
    columns="""
        id bigint, transaction_date date, bank_id string, anomaly_type string,
        anomaly_severity string, actual_value decimal(25,2), expected_range_min decimal(25,2),
        expected_range_max decimal(25,2), z_score decimal(20,4), anomaly_description string,
        is_investigated boolean, investigation_notes string, resolved_at timestamp,
        detected_at timestamp, is_false_positive boolean""",
    key=("transaction_date", "bank_id", "anomaly_type"),
    dated_by="transaction_date",
    defaults={"anomaly_severity": "MEDIUM", "is_investigated": False},
    required=("transaction_date", "bank_id", "anomaly_type"),
    max_lengths={"bank_id": 50},
    allowed={
        "anomaly_type": (
            "statistical_outlier",
            "business_rule_violation",
            "data_quality_issue",
        ),
        "anomaly_severity": ("LOW", "MEDIUM", "HIGH", "CRITICAL"),
    },
)

MONTHLY_SUMMARY = Table(
    name="monthly_bank_summary",
    columns="""
        id bigint, bank_id string, summary_year int, summary_month int, month_name string,
        total_monthly_volume decimal(25,2), total_monthly_transactions bigint,
        avg_daily_volume decimal(25,2), avg_daily_transactions decimal(15,2),
        unique_monthly_customers bigint, avg_transaction_value decimal(15,2),
        max_daily_volume decimal(25,2), min_daily_volume decimal(25,2),
        volume_volatility decimal(20,4), active_days_in_month bigint,
        avg_data_quality_score decimal(5,2), anomaly_count bigint, created_at timestamp""",
    key=("summary_year", "summary_month", "bank_id"),
    dated_by="try_cast(concat(summary_year, '-', summary_month, '-1') AS date)",
    defaults={"anomaly_count": 0},
    required=("bank_id", "summary_year", "summary_month"),
    max_lengths={"bank_id": 50, "month_name": 20},
)

CORE_TABLES = (
    BANK_PROFILES,
    DAILY_BANK_AGGREGATES,
    QUALITY_LOG,
    ANOMALIES,
    MONTHLY_SUMMARY,
)

LOAD_HISTORY = Table(
    name="load_history",
    columns="""
        file_date date, status string, reason string, rows_read bigint, rows_kept bigint,
        processed_at timestamp""",
    key=("file_date", "status"),
)

FAILED_FILE_RECORDS = Table(
    name="failed_file_records",
    columns=f"{FEED_SCHEMA}, file_date date, broken_date boolean",
    key=("file_date",),
)

LATE_ROLLUPS = Table(
    name="late_rollups",
    columns="""
        bank_id string, transaction_date date, file_date date, late_volume decimal(25,2),
        late_count bigint""",
    key=("transaction_date", "bank_id", "file_date"),
    dated_by="transaction_date",
)

QUARANTINE = Table(
    name="quarantine",
    columns="target_table string, bank_id string, reason string, record string",
    key=("target_table", "record"),
)

LOAD_TABLES = (LOAD_HISTORY, FAILED_FILE_RECORDS, LATE_ROLLUPS, QUARANTINE)
