"""DuckDB reference queries for analytics reports and views."""

from tallyhouse.queries.exact_sql import (
    BANK_DAYS_CTES,
    to_decimal,
    divide_half_up,
    timestamp_literal,
    format_money,
    root,
    scaled_variance,
)

_LAST_WEEK_FILTER = "transaction_date BETWEEN DATE '2025-09-23' AND DATE '2025-09-30'"
_THIS_MONTH_FILTER = "transaction_date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'"
_BASE_AGGREGATES = f"""
    sum(v) AS total, CAST(sum(transaction_count) AS BIGINT) AS transactions,
    CAST(sum(unique_customers) AS BIGINT) AS customers, count(DISTINCT transaction_date) AS dates,
    {divide_half_up("sum(m)", "count(m)")} AS mean_value"""

TOP_BANKS = f"""
SELECT bank_id, CAST(sum(total_volume) AS DECIMAL(25,2)) AS total_transaction_volume,
    CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
    avg(avg_transaction_value) AS average_transaction_value,
    count(DISTINCT transaction_date) AS active_days,
    max(transaction_date) AS latest_transaction_date
FROM daily_bank_aggregates WHERE {_LAST_WEEK_FILTER}
GROUP BY bank_id ORDER BY total_transaction_volume DESC, bank_id LIMIT 5"""

WEEKLY_RANKING = f"""
WITH {BANK_DAYS_CTES},
banks AS (
    SELECT bank_id, {_BASE_AGGREGATES}, {root(scaled_variance("v"), "count(*) * count(*)", even=False)} AS deviation
    FROM days WHERE {_LAST_WEEK_FILTER} GROUP BY bank_id
)
SELECT CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS volume_rank, bank_id,
    {format_money("total")} AS formatted_total_volume, transactions AS total_transactions,
    {format_money("mean_value")} AS avg_transaction_value, dates AS active_days,
    CASE WHEN dates = 7 THEN 'Consistent' WHEN dates IN (5, 6, 8) THEN 'Regular'
        ELSE 'Irregular' END
        AS activity_pattern,
    {format_money("deviation")} AS volume_volatility
FROM banks QUALIFY volume_rank <= 5 ORDER BY volume_rank, bank_id"""

MONTHLY_VALUE_PER_CUSTOMER = f"""
SELECT bank_id, 2025 AS year, 9 AS month, 'September' AS month_name,
    sum(total_volume) / nullif(sum(unique_customers), 0) AS avg_transaction_value_per_customer,
    CAST(sum(total_volume) AS DECIMAL(25,2)) AS total_monthly_volume,
    CAST(sum(unique_customers) AS BIGINT) AS total_unique_customers,
    avg(avg_transaction_value) AS avg_individual_transaction_value, count(*) AS active_days_in_month
FROM daily_bank_aggregates WHERE {_THIS_MONTH_FILTER}
GROUP BY bank_id ORDER BY avg_transaction_value_per_customer DESC NULLS LAST, bank_id"""

MONTHLY_CUSTOMER_SEGMENTS = f"""
WITH {BANK_DAYS_CTES},
banks AS (
    SELECT bank_id, {_BASE_AGGREGATES}, max(q) AS best,
        {divide_half_up("sum(v)", "sum(unique_customers)")} AS per_customer,
        {divide_half_up("sum(v)", "count(*)")} AS per_day
    FROM days WHERE {_THIS_MONTH_FILTER} GROUP BY bank_id
)
SELECT bank_id, '2025-09' AS year_month,
    {format_money("per_customer")} AS avg_transaction_value_per_customer,
    {format_money("total")} AS total_monthly_volume, customers AS total_customers,
    {to_decimal(divide_half_up("100 * transactions", "customers"))} AS avg_transactions_per_customer,
    {format_money("mean_value")} AS avg_individual_transaction_value, dates AS active_days,
    {format_money("per_day")} AS avg_daily_volume,
    {to_decimal(divide_half_up("best", "10"), 5, 1)} AS data_quality_percentage,
    CASE WHEN per_customer >= 1000000 THEN 'High Value' WHEN per_customer >= 500000
        THEN 'Medium Value' ELSE 'Standard Value' END AS customer_segment
FROM banks ORDER BY total / nullif(customers, 0) DESC NULLS LAST, bank_id"""

SYSTEM_VOLUME_BANDS = f"""
WITH {BANK_DAYS_CTES},
totals AS (
    SELECT transaction_date, {_BASE_AGGREGATES}, count(DISTINCT bank_id) AS active_banks
    FROM days WHERE transaction_date >= DATE '2025-08-31' GROUP BY transaction_date
),
weeks AS (
    SELECT *, {divide_half_up("sum(total) OVER week", "count(*) OVER week")} AS mean,
        count(*) OVER week * total - sum(total) OVER week AS gap,
        {scaled_variance("total", "OVER week")} AS scatter
    FROM totals WINDOW week AS (ORDER BY transaction_date ROWS 6 PRECEDING)
)
SELECT transaction_date, {format_money("total")} AS daily_volume,
    {format_money("mean")} AS seven_day_avg,
    active_banks, {format_money("mean_value")} AS avg_transaction_value,
    CASE WHEN gap * abs(gap) > 4 * scatter THEN 'High Anomaly'
        WHEN gap * abs(gap) < -4 * scatter THEN 'Low Anomaly'
        WHEN gap * abs(gap) > scatter THEN 'Above Normal'
        WHEN gap * abs(gap) < -scatter THEN 'Below Normal' ELSE 'Normal' END AS volume_status
FROM weeks ORDER BY transaction_date DESC"""

BANK_COMPARISON = f"""
WITH {BANK_DAYS_CTES},
banks AS (
    SELECT bank_id, {_BASE_AGGREGATES}, {divide_half_up("sum(q)", "10 * count(q)")} AS quality,
        {divide_half_up("sum(v)", "sum(unique_customers)")} AS per_customer,
        {divide_half_up("sum(v)", "count(*)")} AS per_day
    FROM days WHERE transaction_date >= DATE '2025-07-02' GROUP BY bank_id
)
SELECT bank_id, dates AS total_active_days, {format_money("total")} AS total_lifetime_volume,
    {format_money("per_day")} AS avg_daily_volume, transactions AS total_transactions,
    {format_money("mean_value")} AS avg_transaction_size, customers AS total_customer_interactions,
    {format_money("per_customer")} AS lifetime_value_per_customer,
    {to_decimal("quality", 5, 1)} AS avg_data_quality,
    CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS volume_rank,
    CAST(rank() OVER (ORDER BY customers DESC NULLS LAST) AS INTEGER) AS customer_reach_rank
FROM banks ORDER BY total DESC, bank_id"""

TIME_SERIES = """
SELECT transaction_date, bank_id, total_volume,
    CAST(transaction_count AS BIGINT) AS transaction_count,
    CAST(avg_transaction_value AS DECIMAL(15,2)) AS avg_transaction_value,
    CAST(unique_customers AS BIGINT) AS unique_customers, data_quality_score,
    CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week,
    dayname(transaction_date) AS day_name,
    CAST(strftime(transaction_date, '%U') AS INTEGER) AS week_number,
    CAST(month(transaction_date) AS INTEGER) AS month_number,
    CAST(quarter(transaction_date) AS INTEGER) AS quarter_number
FROM daily_bank_aggregates WHERE transaction_date >= DATE '2025-04-03'
ORDER BY transaction_date DESC, bank_id"""

_SIZE_AGGREGATES = "count(*) AS row_count, count(DISTINCT bank_id) AS bank_count"

REPORT_SIZES = f"""
SELECT 'top_banks_7d' AS report, {_SIZE_AGGREGATES} FROM ({TOP_BANKS})
UNION ALL SELECT 'weekly_bank_ranking', {_SIZE_AGGREGATES} FROM ({WEEKLY_RANKING})
UNION ALL SELECT 'monthly_value_per_customer', {_SIZE_AGGREGATES} FROM ({MONTHLY_VALUE_PER_CUSTOMER})
UNION ALL SELECT 'monthly_customer_segments', {_SIZE_AGGREGATES} FROM ({MONTHLY_CUSTOMER_SEGMENTS})
UNION ALL SELECT 'system_volume_bands', count(*), NULL FROM ({SYSTEM_VOLUME_BANDS})
UNION ALL SELECT 'bank_comparison', {_SIZE_AGGREGATES} FROM ({BANK_COMPARISON})
UNION ALL SELECT 'time_series_extract', {_SIZE_AGGREGATES} FROM ({TIME_SERIES})"""

DAILY_VOLUME_SUMMARY = """
SELECT transaction_date, count(DISTINCT bank_id) AS active_banks,
    CAST(sum(total_volume) AS DECIMAL(25,2)) AS system_total_volume,
    CAST(sum(transaction_count) AS BIGINT) AS system_total_transactions,
    CAST(sum(unique_customers) AS BIGINT) AS system_total_customers,
    avg(avg_transaction_value) AS system_avg_transaction_value,
    avg(data_quality_score) AS avg_data_quality_score, max(total_volume) AS max_bank_volume,
    min(total_volume) AS min_bank_volume, stddev_pop(total_volume) AS volume_std_deviation
FROM daily_bank_aggregates GROUP BY transaction_date ORDER BY transaction_date DESC"""

BANK_PERFORMANCE_RANKING = f"""
WITH {BANK_DAYS_CTES}
SELECT bank_id, bank_name, bank_type, regulatory_tier,
    count(DISTINCT transaction_date) AS total_active_days,
    {to_decimal("sum(v)", 25)} AS lifetime_total_volume, avg(total_volume) AS avg_daily_volume,
    CAST(sum(transaction_count) AS BIGINT) AS lifetime_transactions,
    avg(m) / 100 AS avg_transaction_value,
    CAST(sum(unique_customers) AS BIGINT) AS total_customer_interactions,
    avg(q) / 100 AS avg_data_quality,
    CAST(rank() OVER (ORDER BY sum(v) DESC) AS INTEGER) AS volume_rank,
    CAST(rank() OVER (ORDER BY sum(q) / count(q) DESC NULLS LAST) AS INTEGER) AS quality_rank,
    CAST(rank() OVER (ORDER BY sum(unique_customers) DESC NULLS LAST) AS INTEGER)
        AS customer_reach_rank
FROM days JOIN bank_profiles USING (bank_id) WHERE transaction_date >= DATE '2025-07-02'
GROUP BY bank_id, bank_name, bank_type, regulatory_tier ORDER BY volume_rank, bank_id"""

RECENT_ANOMALIES = f"""
SELECT id, transaction_date, bank_name, bank_id, anomaly_type, anomaly_severity, actual_value,
    expected_range_min, expected_range_max, z_score, anomaly_description, is_investigated,
    detected_at, CAST(DATE '2025-09-30' - transaction_date AS INTEGER) AS days_since_occurrence
FROM transaction_anomalies JOIN bank_profiles USING (bank_id)
WHERE detected_at >= {timestamp_literal("2025-08-31 23:59:59")} ORDER BY detected_at DESC, id"""
