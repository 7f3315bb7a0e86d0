"""DuckDB SQL for the expected state of the warehouse tables after each maintenance job."""

from tallyhouse.queries.anomalies_sql import detection_ctes
from tallyhouse.queries.exact_sql import (
    BANK_DAYS_CTES,
    to_cents,
    to_decimal,
    divide_half_even,
    divide_half_up,
    quality_level,
    timestamp_literal,
    root,
    scaled_variance,
)
from tallyhouse.queries.processing_sql import PROCESSED_BANK_DAYS

_SUBMISSIONS_CTES = """
violations AS (
    SELECT submission_id, column_name, rule FROM profile_submissions, LATERAL (VALUES
        ('bank_id', 'not_null', bank_id IS NULL),
        ('bank_name', 'not_null', bank_name IS NULL),
        ('bank_id', 'length', length(bank_id) > 50),
        ('bank_name', 'length', length(bank_name) > 200),
        ('headquarters_city', 'length', length(headquarters_city) > 100),
        ('headquarters_country', 'length', length(headquarters_country) > 100),
        ('bank_type', 'enum', bank_type NOT IN ('Commercial', 'Investment', 'Community', 'Online')),
        ('risk_rating', 'enum', risk_rating NOT IN ('Low', 'Medium', 'High')),
        ('regulatory_tier', 'enum', regulatory_tier NOT IN ('Tier1', 'Tier2', 'Tier3')),
        ('total_assets', 'precision', abs(total_assets) >= 1000000000000000000)
    ) checks(column_name, rule, broken)
    WHERE broken
),
fit AS (SELECT * FROM profile_submissions ANTI JOIN violations USING (submission_id))"""

_SUBMITTED_COLUMNS = (
    "bank_name",
    "bank_type",
    "headquarters_city",
    "headquarters_country",
    "established_year",
    "total_assets",
    "employee_count",
    "branch_count",
    "is_active",
    "risk_rating",
    "regulatory_tier",
)

_NEW_PROFILE_COLUMNS = """
    bank_id, bank_name, coalesce(bank_type, 'Commercial'), headquarters_city,
    coalesce(headquarters_country, 'Kenya'), established_year, CAST(total_assets AS DECIMAL(20,2)),
    employee_count, branch_count, coalesce(is_active, true), coalesce(risk_rating, 'Medium'),
    coalesce(regulatory_tier, 'Tier2')"""

CONSTRAINT_VIOLATIONS = f"""
WITH {_SUBMISSIONS_CTES}
SELECT * FROM violations
UNION ALL
SELECT submission_id, 'bank_id', 'unique' FROM profile_submissions WHERE bank_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bank_id ORDER BY submission_id) > 1
    OR bank_id IN (SELECT bank_id FROM bank_profiles)"""

BOOTSTRAPPED_PROFILES = f"""
WITH {_SUBMISSIONS_CTES}
SELECT * EXCLUDE (size_multiplier, volatility) FROM bank_profiles
UNION ALL
SELECT {_NEW_PROFILE_COLUMNS}, {timestamp_literal("2025-09-30 23:59:59")}, {timestamp_literal("2025-09-30 23:59:59")}
FROM fit ANTI JOIN bank_profiles USING (bank_id)
QUALIFY row_number() OVER (PARTITION BY bank_id ORDER BY submission_id) = 1"""

UPDATED_PROFILES = f"""
WITH {_SUBMISSIONS_CTES},
latest AS (
    SELECT * REPLACE (CAST(total_assets AS DECIMAL(20,2)) AS total_assets) FROM fit
    QUALIFY row_number() OVER (
        PARTITION BY bank_id ORDER BY submitted_at DESC, submission_id DESC) = 1
)
SELECT p.bank_id, {", ".join(f"coalesce(s.{name}, p.{name}) AS {name}" for name in _SUBMITTED_COLUMNS)},
    created_at, coalesce(submitted_at, updated_at) AS updated_at,
    IF(submission_id IS NULL, 'kept', 'updated') AS action
FROM bank_profiles p
LEFT JOIN latest s ON s.bank_id = p.bank_id AND coalesce(submitted_at > p.updated_at, true)
UNION ALL
SELECT {_NEW_PROFILE_COLUMNS}, submitted_at, submitted_at, 'inserted'
FROM latest ANTI JOIN bank_profiles USING (bank_id)"""

_CHILD_ROWS_CTE = """
children AS (
    SELECT 'daily_bank_aggregates' AS table_name, id, bank_id FROM daily_bank_aggregates
    UNION ALL SELECT 'transaction_anomalies', id, bank_id FROM transaction_anomalies
    UNION ALL SELECT 'data_quality_log', id, bank_id FROM data_quality_log
    UNION ALL SELECT 'monthly_bank_summary', id, bank_id FROM monthly_bank_summary
)"""

ORPHAN_ROWS = f"""
WITH {_CHILD_ROWS_CTE}
SELECT * FROM children ANTI JOIN bank_profiles USING (bank_id) WHERE bank_id IS NOT NULL"""

ROW_COUNTS_WITHOUT_CLOSED_BANKS = f"""
WITH {_CHILD_ROWS_CTE}
SELECT table_name, bank_id, count(*) AS row_count
FROM (SELECT * FROM children UNION ALL SELECT 'bank_profiles', NULL, bank_id FROM bank_profiles)
LEFT JOIN bank_profiles USING (bank_id)
WHERE is_active IS NOT FALSE OR table_name IN ('daily_bank_aggregates', 'data_quality_log')
GROUP BY table_name, bank_id"""

UPDATED_QUALITY_LOG = f"""
WITH {BANK_DAYS_CTES},
loads AS (SELECT transaction_date AS processing_date, bank_id, data_quality_score, q, v FROM days)
SELECT id AS stored_id, processing_date, bank_id,
    total_records_processed + CAST(v IS NOT NULL AS BIGINT) AS total_records_processed,
    valid_records + CAST(v IS NOT NULL AS BIGINT) AS valid_records, quality_score, quality_level,
    run_status, IF(v IS NULL, processed_at, {timestamp_literal("2025-10-02 03:00:00")}) AS processed_at,
    IF(v IS NULL, 'kept', 'updated') AS action
FROM data_quality_log LEFT JOIN loads USING (processing_date, bank_id)
UNION ALL
SELECT NULL, processing_date, bank_id, 1, 1, data_quality_score, {quality_level("q", "10000")}, 'SUCCESS',
    {timestamp_literal("2025-10-02 03:00:00")}, 'inserted'
FROM loads ANTI JOIN data_quality_log USING (processing_date, bank_id)"""

UPDATED_ANOMALIES = f"""
WITH {BANK_DAYS_CTES}, {detection_ctes("registered")},
today AS (SELECT * FROM detections WHERE transaction_date = DATE '2025-09-30')
SELECT id AS stored_id, transaction_date, bank_id, anomaly_type, a.anomaly_severity, a.actual_value,
    a.expected_range_min, a.expected_range_max, coalesce(d.z_score, a.z_score) AS z_score,
    coalesce(d.anomaly_description, a.anomaly_description) AS anomaly_description, is_investigated,
    investigation_notes, resolved_at,
    IF(d.z_score IS NULL, detected_at, {timestamp_literal("2025-10-01 02:00:00")}) AS detected_at,
    IF(d.z_score IS NULL, 'kept', 'updated') AS action
FROM transaction_anomalies a LEFT JOIN today d USING (transaction_date, bank_id, anomaly_type)
UNION ALL
SELECT NULL, *, false, NULL, NULL, {timestamp_literal("2025-10-01 02:00:00")}, 'inserted'
FROM today ANTI JOIN transaction_anomalies USING (transaction_date, bank_id, anomaly_type)"""

COMPACTED_ANOMALIES = """
SELECT transaction_date, bank_id, anomaly_type, id, anomaly_severity, actual_value,
    first_value(z_score) OVER latest AS z_score,
    first_value(anomaly_description) OVER latest AS anomaly_description,
    first_value(detected_at) OVER latest AS detected_at,
    coalesce(bool_or(is_investigated) OVER same, false) AS is_investigated,
    max(resolved_at) OVER same AS resolved_at, count(*) OVER same AS detections
FROM transaction_anomalies a
WINDOW same AS (PARTITION BY transaction_date, bank_id, anomaly_type),
    latest AS (PARTITION BY transaction_date, bank_id, anomaly_type
        ORDER BY a.detected_at DESC NULLS LAST, id DESC)
QUALIFY id = min(id) OVER same"""

_MONTH_MEASURES = f"""
    {to_decimal("sum(v)", 25)} AS total_monthly_volume,
    CAST(sum(transaction_count) AS BIGINT) AS total_monthly_transactions,
    {to_decimal(divide_half_up("sum(v)", "count(*)"))} AS avg_daily_volume,
    {to_decimal(divide_half_up("100 * sum(transaction_count)", "count(*)"))} AS avg_daily_transactions,
    CAST(sum(unique_customers) AS BIGINT) AS unique_monthly_customers,
    {to_decimal(divide_half_up("sum(m)", "count(m)"))} AS avg_transaction_value,
    {to_decimal("max(v)")} AS max_daily_volume, {to_decimal("min(v)")} AS min_daily_volume,
    {to_decimal(root(f"10000 * {scaled_variance('v')}", "count(*) * count(*)", even=False), 20, 4)}
        AS volume_volatility,
    count(DISTINCT transaction_date) AS active_days_in_month,
    {to_decimal(divide_half_up("sum(q)", "count(q)"), 5)} AS avg_data_quality_score"""

REFRESHED_SUMMARY = f"""
WITH {BANK_DAYS_CTES}
SELECT bank_id, 2025 AS summary_year, 9 AS summary_month, 'September' AS month_name,
    {_MONTH_MEASURES},
    (SELECT count(*) FROM transaction_anomalies a WHERE a.bank_id = r.bank_id
        AND strftime(a.transaction_date, '%Y-%m') = '2025-09') AS anomaly_count
FROM registered r WHERE strftime(transaction_date, '%Y-%m') = '2025-09' GROUP BY bank_id
UNION ALL
SELECT * EXCLUDE (id) FROM monthly_bank_summary WHERE summary_year != 2025 OR summary_month != 9"""

SUMMARY_FROM_RAW = f"""
WITH processed AS ({PROCESSED_BANK_DAYS}),
registered AS (
    SELECT *, {to_cents("total_volume")} AS v, {to_cents("avg_transaction_value")} AS m,
        {to_cents("data_quality_score")} AS q
    FROM processed SEMI JOIN bank_profiles USING (bank_id)
),
{detection_ctes("registered")}
SELECT bank_id, CAST(year(transaction_date) AS INTEGER) AS summary_year,
    CAST(month(transaction_date) AS INTEGER) AS summary_month,
    monthname(transaction_date) AS month_name, {_MONTH_MEASURES},
    count(anomaly_type) AS anomaly_count, {timestamp_literal("2025-09-30 23:59:59")} AS created_at
FROM registered LEFT JOIN detections USING (bank_id, transaction_date) GROUP BY 1, 2, 3, 4"""

CLOSED_MONTHS = f"""
WITH {BANK_DAYS_CTES}, {detection_ctes("registered")},
alerts AS (
    SELECT bank_id, year(transaction_date) AS y, month(transaction_date) AS mo, count(*) AS alerts,
        count(*) FILTER (is_new) AS new_alerts
    FROM (
        SELECT bank_id, transaction_date, false AS is_new FROM transaction_anomalies
        UNION ALL
        SELECT bank_id, transaction_date, true FROM detections
        ANTI JOIN transaction_anomalies USING (transaction_date, bank_id, anomaly_type)
    ) GROUP BY 1, 2, 3
),
months AS (
    SELECT bank_id, year(transaction_date) AS y, month(transaction_date) AS mo, sum(v) AS total,
        sum(transaction_count) AS transactions, count(DISTINCT transaction_date) AS active
    FROM registered WHERE transaction_date BETWEEN DATE '2024-09-01' AND DATE '2025-09-30'
    GROUP BY 1, 2, 3
)
SELECT bank_id, CAST(y AS INTEGER) AS summary_year, CAST(mo AS INTEGER) AS summary_month,
    {to_decimal("total", 25)} AS total_monthly_volume,
    CAST(transactions AS BIGINT) AS total_monthly_transactions, active AS active_days_in_month,
    coalesce(alerts, 0) AS anomaly_count, coalesce(new_alerts, 0) AS new_anomalies
FROM months LEFT JOIN alerts USING (bank_id, y, mo)"""

PER_CUSTOMER_RATIOS = f"""
WITH {BANK_DAYS_CTES}
SELECT bank_id, transaction_date, total_volume,
    CAST(transaction_count AS BIGINT) AS transaction_count,
    {to_decimal("coalesce(m, 0)")} AS avg_transaction_value,
    CAST(coalesce(std_transaction_value, 0) AS DECIMAL(15,2)) AS std_transaction_value,
    CAST(coalesce(unique_customers, 0) AS BIGINT) AS unique_customers,
    {to_decimal("coalesce(q, 0)", 5)} AS data_quality_score,
    coalesce({to_decimal(divide_half_even("100::HUGEINT * transaction_count", "unique_customers"))}, 0)
        AS avg_transactions_per_customer,
    coalesce({to_decimal(divide_half_even("v", "unique_customers"))}, 0) AS avg_value_per_customer
FROM days"""

STALE_SUMMARIES = f"""
WITH {BANK_DAYS_CTES},
actual AS (
    SELECT bank_id, year(transaction_date) AS summary_year,
        month(transaction_date) AS summary_month, {to_decimal("sum(v)", 25)} AS actual_volume,
        sum(transaction_count) AS transactions, count(*) AS active
    FROM registered GROUP BY 1, 2, 3
),
compared AS (
    SELECT bank_id, TRY(make_date(summary_year, summary_month, 1)) AS month_start,
        CASE WHEN id IS NULL THEN 'missing' WHEN active IS NULL THEN 'obsolete'
            WHEN (total_monthly_volume = actual_volume AND total_monthly_transactions = transactions
                AND active_days_in_month = active) IS NOT TRUE THEN 'outdated' END AS finding,
        CAST(total_monthly_volume AS DECIMAL(25,2)) AS stored_volume, actual_volume
    FROM monthly_bank_summary FULL JOIN actual USING (bank_id, summary_year, summary_month)
)
SELECT * FROM compared
WHERE finding IS NOT NULL AND month_start BETWEEN DATE '2024-09-01' AND DATE '2025-09-30'"""


def _stored_violations(table: str, key: str, *checks: str) -> str:
    rules = [
        f"('{key}', 'unique', bank_id IS NOT NULL AND id > first_id)",
        "('bank_id', 'length', length(bank_id) > 50)",
        *checks,
    ]
    return f"""
SELECT '{table}' AS table_name, id, column_name, rule
FROM (SELECT *, min(id) OVER (PARTITION BY {key}) AS first_id FROM {table}),
    LATERAL (VALUES {", ".join(rules)}) checks(column_name, rule, broken)
WHERE broken"""


def _enum_check(column: str, allowed_values: str) -> str:
    return f"('{column}', 'enum', {column} NOT IN {tuple(allowed_values.split())})"


STORED_VIOLATIONS = " UNION ALL ".join(
    [
        _stored_violations("daily_bank_aggregates", "transaction_date, bank_id"),
        _stored_violations(
            "data_quality_log",
            "processing_date, bank_id",
            _enum_check("quality_level", "EXCELLENT GOOD ACCEPTABLE POOR"),
            _enum_check("run_status", "SUCCESS FAILED PARTIAL"),
        ),
        _stored_violations(
            "transaction_anomalies",
            "transaction_date, bank_id, anomaly_type",
            _enum_check(
                "anomaly_type",
                "statistical_outlier business_rule_violation data_quality_issue",
            ),
            _enum_check("anomaly_severity", "LOW MEDIUM HIGH CRITICAL"),
        ),
        _stored_violations(
            "monthly_bank_summary",
            "summary_year, summary_month, bank_id",
            "('month_name', 'length', length(month_name) > 20)",
        ),
    ]
)
