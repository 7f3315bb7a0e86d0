"""DuckDB reference SQL for the dashboard datasets and measures."""

from tallyhouse.queries.customers_sql import RETENTION
from tallyhouse.queries.exact_sql import (
    BANK_DAYS_CTES,
    to_cents,
    to_decimal,
    divide_half_even,
    divide_half_up,
    root,
    scaled_variance,
)
from tallyhouse.queries.loading_sql import BACKFILL_CTES


def _percent_of_volume(percent: str, customer_count: str = "1") -> str:
    return f"coalesce({to_decimal(divide_half_even(f'v * {percent}', f'100 * greatest({customer_count}, 0)'))}, 0)"


_MEASURES = f"""
    {to_decimal("sum(v)", 25)} AS total_volume,
    CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
    CAST(sum(unique_customers) AS BIGINT) AS total_customers,
    sum(v) / nullif(sum(transaction_count), 0) / 100 AS avg_transaction_value,
    avg(tenths) / 10 AS avg_data_quality, count(DISTINCT bank_id) AS active_banks"""

_SCOPES_CTE = """
scoped AS (
    SELECT 'bank' AS scope, bank_id, transaction_date, v FROM registered
    UNION ALL SELECT 'system', NULL, transaction_date, v FROM registered
)"""

DAILY_TRANSACTIONS = f"""
WITH {BANK_DAYS_CTES},
split AS (
    SELECT *, CASE WHEN contains(bank_name, 'Digital') THEN [25, 25, 20, 30]
        WHEN contains(bank_name, 'Heritage') THEN [35, 35, 20, 10] ELSE [35, 25, 20, 20] END
            AS shares
    FROM registered
)
SELECT transaction_date, bank_id, bank_name, total_volume,
    CAST(transaction_count AS BIGINT) AS transaction_count, {to_decimal("m")} AS avg_transaction_value,
    CAST(unique_customers AS BIGINT) AS unique_customers,
    {_percent_of_volume("100", "unique_customers")} AS avg_value_per_customer,
    {to_decimal("tenths", 5, 1)} AS data_quality_score,
    CAST(isodow(transaction_date) AS INTEGER) AS day_of_week, dayname(transaction_date) AS day_name,
    CAST(month(transaction_date) AS INTEGER) AS month, monthname(transaction_date) AS month_name,
    'Q' || quarter(transaction_date) AS quarter, CAST(year(transaction_date) AS INTEGER) AS year,
    CAST(week(transaction_date) AS INTEGER) AS week_number,
    isodow(transaction_date) > 5 AS is_weekend,
    {_percent_of_volume("shares[1]")} AS transfer_volume,
    {_percent_of_volume("shares[2]")} AS deposit_volume,
    {_percent_of_volume("shares[3]")} AS withdrawal_volume,
    {_percent_of_volume("shares[4]")} AS payment_volume,
    CAST(100 * volatility AS DECIMAL(5,1)) AS volatility_score, market_segment
FROM split"""

CUSTOMER_TIERS = f"""
WITH {BANK_DAYS_CTES},
tiers AS (
    SELECT *, 15::BIGINT * unique_customers // 100 AS high,
        35::BIGINT * unique_customers // 100 AS medium
    FROM registered
)
SELECT transaction_date, bank_id, bank_name, high AS high_value_customers,
    medium AS medium_value_customers, unique_customers - high - medium AS regular_customers,
    {_percent_of_volume("60")} AS high_value_volume,
    {_percent_of_volume("25")} AS medium_value_volume,
    {_percent_of_volume("15")} AS regular_value_volume,
    {_percent_of_volume("60", "high")} AS avg_high_value,
    {_percent_of_volume("25", "medium")} AS avg_medium_value,
    {_percent_of_volume("15", "unique_customers - high - medium")} AS avg_regular_value
FROM tiers"""

CUSTOMER_ANALYSIS = f"""
SELECT tiers.*, customer_retention_rate, new_customers
FROM ({CUSTOMER_TIERS}) tiers LEFT JOIN ({RETENTION}) USING (bank_id, transaction_date)"""

BANK_SUMMARY = f"""
WITH {BANK_DAYS_CTES}
SELECT bank_id, bank_name, market_segment, {to_decimal("sum(v)", 25)} AS total_lifetime_volume,
    {to_decimal(divide_half_even("sum(v)", "count(*)"))} AS avg_daily_volume,
    {to_decimal(root(scaled_variance("v"), "count(*) * (count(*) - 1)", even=True), 25)} AS volume_volatility,
    CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
    CAST(sum(unique_customers) AS BIGINT) AS total_customers,
    {to_decimal(divide_half_even("10 * sum(tenths)", "count(tenths)"), 6)} AS avg_data_quality
FROM registered GROUP BY bank_id, bank_name, market_segment"""

MONTHLY_TRENDS = f"""
WITH {BANK_DAYS_CTES}
SELECT CAST(year(transaction_date) AS INTEGER) AS year,
    CAST(month(transaction_date) AS INTEGER) AS month, monthname(transaction_date) AS month_name,
    {to_decimal("sum(v)", 25)} AS monthly_volume,
    CAST(sum(transaction_count) AS BIGINT) AS monthly_transactions,
    CAST(sum(unique_customers) AS BIGINT) AS monthly_customers,
    count(DISTINCT bank_id) AS active_banks
FROM registered GROUP BY 1, 2, 3"""

WEEKLY_PATTERNS = f"""
WITH {BANK_DAYS_CTES}
SELECT dayname(transaction_date) AS day_name,
    CAST(isodow(transaction_date) AS INTEGER) AS day_of_week,
    isodow(transaction_date) > 5 AS is_weekend,
    {to_decimal(divide_half_even("sum(v)", "count(*)"))} AS avg_daily_volume,
    {to_decimal(divide_half_even("100 * sum(transaction_count)", "count(*)"))} AS avg_daily_transactions,
    {to_decimal(divide_half_even("100 * sum(unique_customers)", "count(unique_customers)"))}
        AS avg_daily_customers
FROM registered GROUP BY 1, 2, 3"""

EXPORT_MANIFEST = f"""
WITH sizes(dataset, records, column_count) AS (
    SELECT 'daily_transactions', count(*), 23 FROM ({DAILY_TRANSACTIONS})
    UNION ALL SELECT 'anomaly_analysis', count(*), 27 FROM ({DAILY_TRANSACTIONS})
    UNION ALL SELECT 'customer_analysis', count(*), 14 FROM ({CUSTOMER_TIERS})
    UNION ALL SELECT 'bank_summary', count(*), 9 FROM ({BANK_SUMMARY})
    UNION ALL SELECT 'monthly_trends', count(*), 7 FROM ({MONTHLY_TRENDS})
    UNION ALL SELECT 'weekly_patterns', count(*), 6 FROM ({WEEKLY_PATTERNS})
)
SELECT *, {to_decimal(divide_half_even("800 * records * column_count", "1048576"))} AS file_size_mb,
    CAST(sum(records) OVER () AS BIGINT) AS total_records
FROM sizes"""

SEASONAL_BASELINE = f"""
WITH {BANK_DAYS_CTES}
SELECT bank_id, transaction_date, total_volume,
    CAST(greatest(5000 * size_multiplier, 50000 * size_multiplier
        * [1, 1, 1, 1, 1.2, 0.6, 0.3][isodow(transaction_date)]
        * [0.8, 1, 1, 1, 1, 0.9, 0.9, 0.9, 1, 1, 1.3, 1.3][month(transaction_date)]
    ) AS DECIMAL(15,2)) AS expected_volume,
    total_volume / nullif(expected_volume, 0) AS actual_to_expected
FROM registered"""

STORED_TYPE_MIX = r"""
WITH entries AS (
    SELECT bank_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
        unnest(regexp_extract_all(transaction_type_breakdown, $$'([^']*)': (\d+)$$, 1))
            AS transaction_type,
        unnest(regexp_extract_all(transaction_type_breakdown, $$'([^']*)': (\d+)$$, 2)) AS digits
    FROM daily_bank_aggregates
),
counts AS (
    SELECT bank_id, month_start, transaction_type,
        CAST(sum(CAST(digits AS BIGINT)) AS BIGINT) AS type_count
    FROM entries WHERE length(digits) <= 9 GROUP BY 1, 2, 3
)
SELECT *,
    type_count / nullif(sum(type_count) OVER (PARTITION BY bank_id, month_start), 0) AS type_share
FROM counts"""

MEASURES_BY_DIMENSION = f"""
WITH {BANK_DAYS_CTES},
members AS (
    SELECT *,
        unnest(['bank_id', 'bank_name', 'market_segment', 'transaction_date', 'day_name', 'month',
            'all']) AS dimension,
        unnest([bank_id, bank_name, market_segment, strftime(transaction_date, '%Y-%m-%d'),
            dayname(transaction_date), strftime(transaction_date, '%Y-%m'), 'all']) AS member
    FROM registered
)
SELECT dimension, member, {_MEASURES} FROM members GROUP BY dimension, member"""

DATE_HIERARCHY = f"""
WITH {BANK_DAYS_CTES},
dated AS (
    SELECT *, CAST(year(transaction_date) AS INTEGER) AS year,
        'Q' || quarter(transaction_date) AS quarter,
        CAST(month(transaction_date) AS INTEGER) AS month,
        CAST(week(transaction_date) AS INTEGER) AS week_number
    FROM registered
)
SELECT CASE WHEN transaction_date IS NOT NULL THEN 'day' WHEN week_number IS NOT NULL THEN 'week'
        WHEN month IS NOT NULL THEN 'month' WHEN quarter IS NOT NULL THEN 'quarter' ELSE 'year'
    END AS level, year, quarter, month, week_number, transaction_date, {_MEASURES}
FROM dated GROUP BY year, ROLLUP (quarter, month, week_number, transaction_date)"""

MONTH_OVER_MONTH = f"""
WITH {BANK_DAYS_CTES}, {_SCOPES_CTE},
months AS (
    SELECT scope, bank_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
        sum(v) AS total
    FROM scoped GROUP BY 1, 2, 3
),
pairs AS (
    SELECT this.*, last.total AS before, this.total - coalesce(last.total, 0) AS delta
    FROM months this LEFT JOIN months last ON this.bank_id IS NOT DISTINCT FROM last.bank_id
        AND this.month_start = last.month_start + INTERVAL 1 MONTH
)
SELECT scope, bank_id, month_start, {to_decimal("total", 25)} AS monthly_volume,
    {to_decimal("before", 25)} AS previous_volume, {to_decimal("delta", 25)} AS volume_delta,
    delta / nullif(before, 0) AS growth,
    coalesce({to_decimal(divide_half_up("1000 * delta", "before"), 25, 1)}, 0) || '%' AS growth_text
FROM pairs"""

WEEKEND_EFFECT = f"""
WITH {BANK_DAYS_CTES}, {_SCOPES_CTE}
SELECT scope, bank_id, avg(v) FILTER (isodow(transaction_date) > 5) / 100 AS weekend_avg,
    avg(v) FILTER (isodow(transaction_date) <= 5) / 100 AS weekday_avg,
    coalesce(weekend_avg / nullif(weekday_avg, 0), 0) - 1 AS weekend_effect
FROM scoped GROUP BY scope, bank_id"""

MOVING_AVERAGE = f"""
WITH {BANK_DAYS_CTES}, {_SCOPES_CTE}
SELECT DISTINCT scope, bank_id, transaction_date, count(*) OVER week AS rows_in_period,
    sum(v) OVER week / count(*) OVER week / 100 AS volume_7day_ma
FROM scoped
WINDOW week AS (PARTITION BY scope, bank_id ORDER BY transaction_date
    RANGE INTERVAL 6 DAYS PRECEDING)
"""

TOP_BANK_FLAGS = f"""
WITH {BANK_DAYS_CTES}
SELECT *, CAST(volume_rank <= 5 AS INTEGER) AS is_top_bank FROM (
    SELECT bank_id, bank_name, {to_decimal("sum(v)", 25)} AS bank_volume,
        CAST(rank() OVER (ORDER BY sum(v) DESC) AS INTEGER) AS volume_rank
    FROM registered GROUP BY bank_id, bank_name
)"""

TOP_BANK_SERIES = f"""
WITH {BANK_DAYS_CTES},
slice AS (
    SELECT *, sum(v) OVER (PARTITION BY transaction_date) AS day_total,
        sum(v) OVER (PARTITION BY bank_id ORDER BY transaction_date) AS running
    FROM registered WHERE transaction_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30'
),
ranks AS (
    SELECT bank_id, CAST(rank() OVER (ORDER BY sum(v) DESC) AS INTEGER) AS volume_rank
    FROM slice GROUP BY bank_id
)
SELECT bank_id, transaction_date, bank_name, volume_rank, total_volume,
    CAST(transaction_count AS BIGINT) AS transaction_count,
    {to_decimal("running", 25)} AS running_volume,
    v / nullif(day_total, 0) AS share_of_day
FROM slice JOIN ranks USING (bank_id) WHERE volume_rank <= 5"""

MEASURES_AFTER_BACKFILL = f"""
WITH {BACKFILL_CTES},
judged AS (
    SELECT bank_id, transaction_date AS day, v, transaction_count, unique_customers,
        {divide_half_even(to_cents("data_quality_score"), "10")} AS tenths,
        count(*) OVER bank * v - sum(v) OVER bank AS gap, {scaled_variance("v", "OVER bank")} AS scatter
    FROM loaded SEMI JOIN bank_profiles USING (bank_id) WINDOW bank AS (PARTITION BY bank_id)
),
scoped AS (
    SELECT 'bank' AS scope, bank_id AS member, * FROM judged
    UNION ALL SELECT 'system', '', * FROM judged
),
shown AS (
    SELECT scope, member, {_MEASURES}, sum(v) AS volume,
        coalesce(avg(v) FILTER (isodow(day) > 5) / nullif(avg(v) FILTER (isodow(day) < 6), 0), 0)
            - 1 AS weekend_effect,
        avg(v) FILTER (day >= DATE '2025-10-05') / 100 AS volume_7day_ma,
        count(*) FILTER (gap * gap > 4 * scatter) AS anomalous_days
    FROM scoped WHERE day BETWEEN DATE '2025-09-12' AND DATE '2025-10-11' GROUP BY scope, member
),
earlier AS (
    SELECT scope, member, sum(v) AS before FROM scoped
    WHERE day BETWEEN DATE '2025-08-12' AND DATE '2025-09-11' GROUP BY scope, member
)
SELECT scope, IF(scope = 'bank', member, NULL) AS bank_id,
    * EXCLUDE (scope, member, volume, before, volume_7day_ma, anomalous_days),
    IF(scope = 'bank', (rank() OVER (PARTITION BY scope ORDER BY volume DESC) <= 5)::INT, NULL)
        AS is_top_bank,
    {to_decimal("before", 25)} AS previous_volume,
    {to_decimal("volume - coalesce(before, 0)", 25)} AS volume_delta,
    (volume - before) / nullif(before, 0) AS growth, volume_7day_ma, anomalous_days
FROM shown LEFT JOIN earlier USING (scope, member)"""
