"""DuckDB reference SQL for the exact customer metrics."""

from tallyhouse.queries.exact_sql import to_decimal, divide_half_even
from tallyhouse.queries.processing_sql import CLEANING_CTES

_CUSTOMER_MONTHS_CTE = """
customer_months AS (
    SELECT bank_id, CAST(date_trunc('month', day) AS DATE) AS month_start, customer_id,
        sum(c) AS total, count(DISTINCT day) AS active
    FROM firsts GROUP BY 1, 2, 3
)"""

RETENTION = f"""
WITH {CLEANING_CTES},
visits AS (SELECT DISTINCT bank_id, customer_id, day FROM sound),
yesterday AS (SELECT bank_id, customer_id, day + 1 AS day, true AS came FROM visits),
starts AS (SELECT bank_id, customer_id, min(day) AS first_day FROM visits GROUP BY 1, 2),
previous AS (SELECT bank_id, day, count(*) AS before FROM yesterday GROUP BY 1, 2),
counts AS (
    SELECT bank_id, day, count(*) AS active, count(*) FILTER (day = first_day) AS fresh,
        count(came) AS retained
    FROM visits JOIN starts USING (bank_id, customer_id)
    LEFT JOIN yesterday USING (bank_id, customer_id, day) GROUP BY bank_id, day
)
SELECT bank_id, day AS transaction_date, active AS active_customers, fresh AS new_customers,
    coalesce(before, 0) AS previous_day_customers, retained AS retained_customers,
    {to_decimal(divide_half_even("1000 * retained", "before"), 5, 1)} AS customer_retention_rate
FROM counts LEFT JOIN previous USING (bank_id, day)"""

MONTHLY_CUSTOMERS = f"""
WITH {CLEANING_CTES}, {_CUSTOMER_MONTHS_CTE}
SELECT bank_id, month_start, {to_decimal("sum(total)", 25)} AS monthly_volume,
    count(*) AS distinct_customers, CAST(sum(active) AS BIGINT) AS summed_daily_customers,
    count(*) FILTER (active > 1) AS repeat_customers,
    sum(total) / count(*) / 100 AS true_value_per_customer,
    sum(total) / sum(active) / 100 AS reported_value_per_customer
FROM customer_months GROUP BY bank_id, month_start"""

MEASURED_TIERS = f"""
WITH {CLEANING_CTES}, {_CUSTOMER_MONTHS_CTE},
placed AS (
    SELECT *, count(*) OVER month AS n, sum(total) OVER month AS month_total,
        row_number() OVER (PARTITION BY bank_id, month_start ORDER BY total DESC, customer_id)
            AS place
    FROM customer_months WINDOW month AS (PARTITION BY bank_id, month_start)
)
SELECT bank_id, month_start,
    CASE WHEN place <= 15 * n // 100 THEN 'high'
        WHEN place <= 15 * n // 100 + 35 * n // 100 THEN 'medium' ELSE 'regular' END AS tier,
    count(*) AS customers, {to_decimal("sum(total)", 25)} AS tier_volume,
    {to_decimal("min(total)", 25)} AS min_customer_volume,
    sum(total) / nullif(max(month_total), 0) AS volume_share
FROM placed GROUP BY 1, 2, 3"""

MEASURED_TYPE_SPLIT = f"""
WITH {CLEANING_CTES},
types AS (
    SELECT bank_id, transaction_type, count(*) AS k, sum(c) AS total FROM firsts GROUP BY 1, 2
),
assumed AS (
    SELECT bank_id, bank_total,
        unnest(['TRANSFER', 'DEPOSIT', 'WITHDRAWAL', 'PAYMENT', 'UNKNOWN']) AS transaction_type,
        unnest(CASE WHEN contains(bank_name, 'Digital') THEN [25, 25, 20, 30, 0]
            WHEN contains(bank_name, 'Heritage') THEN [35, 35, 20, 10, 0]
            ELSE [35, 25, 20, 20, 0] END) AS share
    FROM bank_profiles
    JOIN (SELECT bank_id, sum(total) AS bank_total FROM types GROUP BY 1) USING (bank_id)
)
SELECT bank_id, transaction_type, coalesce(k, 0) AS transaction_count,
    {to_decimal("coalesce(total, 0)", 25)} AS type_volume,
    coalesce(total, 0) / nullif(bank_total, 0) AS actual_share,
    {to_decimal("share", 3)} AS assumed_share
FROM assumed LEFT JOIN types USING (bank_id, transaction_type)"""
