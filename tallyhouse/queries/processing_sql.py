"""DuckDB reference queries for raw transaction processing."""

from tallyhouse.queries.exact_sql import (
    to_decimal,
    divide_half_even,
    is_number,
    quality_level,
    parse_millionths,
    timestamp_literal,
    root,
    scaled_variance,
    score,
    parse_timestamp,
    trim_whitespace,
)

_NOW = timestamp_literal("2025-09-30 23:59:59")
_TRANSACTION_TYPES = "('TRANSFER', 'DEPOSIT', 'WITHDRAWAL', 'PAYMENT', 'UNKNOWN')"

# CTEs that apply the cleaning rules to raw transactions. ``c`` is the amount in cents.
CLEANING_CTES = f"""
parsed AS (
    SELECT ingest_seq, {trim_whitespace("transaction_id")} AS transaction_id,
        {trim_whitespace("bank_id")} AS bank_id, {trim_whitespace("customer_id")} AS customer_id,
        transaction_type NOT IN {_TRANSACTION_TYPES} AS has_invalid_type,
        IF(transaction_type IN {_TRANSACTION_TYPES}, transaction_type, 'UNKNOWN') AS transaction_type,
        {is_number("amount")} AS is_number, {parse_millionths("amount")} AS exact,
        {parse_timestamp("transaction_date")} AS ts,
        coalesce(description, 'No description') AS description
    FROM raw_transactions
),
inspected AS (
    SELECT *, {divide_half_even("exact", "10000")} AS c, CAST(ts AS DATE) AS day,
        CASE WHEN bank_id IS NULL OR customer_id IS NULL OR is_number IS NULL THEN 'null_critical'
            WHEN NOT is_number THEN 'bad_amount'
            WHEN exact IS NULL OR exact <= 0 OR exact > 1000000000000 THEN 'amount_range'
            WHEN ts IS NULL THEN 'bad_date'
            WHEN ts > TIMESTAMP '2025-09-30 23:59:59' THEN 'future_date'
            WHEN transaction_id = '' OR bank_id = '' OR customer_id = '' THEN 'empty_id'
        END AS broken
    FROM parsed
),
sound AS (
    SELECT *, min(ingest_seq) OVER same AS first_copy, count(*) OVER same AS copies
    FROM inspected WHERE broken IS NULL
    WINDOW same AS (PARTITION BY bank_id, customer_id, c, ts)
),
measured AS (
    SELECT *, count(*) OVER bank AS n, count(*) OVER bank * c - sum(c) OVER bank AS gap,
        {scaled_variance("c", "OVER bank")} AS scatter
    FROM sound WHERE ingest_seq = first_copy
    WINDOW bank AS (PARTITION BY bank_id)
),
firsts AS (SELECT *, gap * gap * (n - 1) > 9 * n * scatter AS is_outlier FROM measured),
verdicts AS (
    SELECT inspected.*, nullif(sound.first_copy, ingest_seq) AS duplicate_of,
        coalesce(inspected.broken, CASE WHEN sound.first_copy < ingest_seq THEN 'duplicate'
            WHEN is_outlier THEN 'outlier' END) AS reason
    FROM inspected LEFT JOIN sound USING (ingest_seq) LEFT JOIN firsts USING (ingest_seq)
)"""

_CLEAN_COLUMNS = f"""
    ingest_seq, transaction_id, bank_id, customer_id, transaction_type, {to_decimal("c")} AS amount,
    to_timestamp(epoch(ts)) AS transaction_date, description"""

CLEAN_TRANSACTIONS = f"WITH {CLEANING_CTES} SELECT {_CLEAN_COLUMNS} FROM sound"

DEDUPLICATED_TRANSACTIONS = f"WITH {CLEANING_CTES} SELECT {_CLEAN_COLUMNS} FROM firsts"

DEDUPLICATED_WITH_COUNTS = (
    f"WITH {CLEANING_CTES} SELECT {_CLEAN_COLUMNS}, copies FROM firsts"
)

AMOUNT_OUTLIERS = f"""
WITH {CLEANING_CTES}
SELECT {_CLEAN_COLUMNS}, abs(gap) / sqrt(scatter * n / (n - 1)) AS amount_zscore,
    'statistical_outlier' AS anomaly_type, {_NOW} AS detected_at
FROM firsts WHERE is_outlier"""

PROCESSED_BANK_DAYS = f"""
WITH {CLEANING_CTES},
valid AS (SELECT * FROM firsts WHERE NOT is_outlier),
bank_days AS (
    SELECT bank_id, day, sum(c) AS total, count(*) AS k, {scaled_variance("c")} AS spread,
        CAST(2 * median(c) AS HUGEINT) AS twice_median, min(c) AS low, max(c) AS high,
        count(DISTINCT customer_id) AS customers, count(DISTINCT transaction_id) AS ids,
        CAST(to_json(histogram(transaction_type)) AS VARCHAR) AS types
    FROM valid GROUP BY bank_id, day
)
SELECT bank_id, day AS transaction_date, {to_decimal("total", 25)} AS total_volume,
    k AS transaction_count, {to_decimal(divide_half_even("total", "k"))} AS avg_transaction_value,
    {to_decimal(root("spread", "greatest(k * (k - 1), 1)", even=True))} AS std_transaction_value,
    {to_decimal(divide_half_even("twice_median", "2"))} AS median_transaction_value,
    {to_decimal("low")} AS min_transaction_value, {to_decimal("high")} AS max_transaction_value,
    customers AS unique_customers, ids AS unique_transaction_ids,
    types AS transaction_type_breakdown,
    {to_decimal(divide_half_even("100 * k", "customers"))} AS avg_transactions_per_customer,
    {to_decimal(divide_half_even("total", "customers"), 25)} AS avg_value_per_customer,
    (SELECT {score("count(*) FILTER (reason IS NULL)", "count(*)")} FROM verdicts)
        AS data_quality_score
FROM bank_days"""

TOP_BANKS_FROM_RAW = f"""
SELECT bank_id, CAST(sum(total_volume) AS DECIMAL(25,2)) AS total_transaction_volume,
    CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
    avg(avg_transaction_value) AS average_transaction_value, count(*) AS active_days,
    max(transaction_date) AS latest_transaction_date
FROM ({PROCESSED_BANK_DAYS})
WHERE transaction_date BETWEEN DATE '2025-09-23' AND DATE '2025-09-30'
GROUP BY bank_id ORDER BY total_transaction_volume DESC, bank_id LIMIT 5"""

QUALITY_REPORT = f"""
WITH {CLEANING_CTES},
counters AS (
    SELECT count(*) AS total_records,
        (SELECT count(*) FROM verdicts WHERE reason IS NULL) AS valid_records,
        5 * count(*) - count(transaction_id) - count(bank_id) - count(customer_id) - count(amount)
            - count(transaction_date) AS null_records,
        (SELECT count(*) FROM parsed WHERE is_number IS NOT TRUE) AS invalid_amounts,
        count(*) - count(DISTINCT (bank_id, customer_id, amount, transaction_date))
            AS duplicate_records
    FROM raw_transactions
)
SELECT *, {score("valid_records", "greatest(total_records, 1)")} AS quality_score,
    {quality_level("valid_records", "total_records")} AS quality_level,
    (SELECT count(*) FROM firsts WHERE is_outlier) AS anomaly_count, {_NOW} AS processing_timestamp
FROM counters"""

REJECTED_TRANSACTIONS = f"""
WITH {CLEANING_CTES}
SELECT ingest_seq, raw.transaction_id, raw.bank_id, raw.customer_id, raw.amount,
    raw.transaction_date, reason, duplicate_of
FROM raw_transactions raw JOIN verdicts USING (ingest_seq) WHERE reason IS NOT NULL"""

CLEANING_COUNTS = f"""
WITH {CLEANING_CTES},
rules(step, rule) AS (
    VALUES (1, 'null_critical'), (2, 'bad_amount'), (3, 'amount_range'), (4, 'bad_date'),
        (5, 'future_date'), (6, 'empty_id'), (7, 'invalid_type'), (8, 'duplicate'), (9, 'outlier')
),
exits AS (
    SELECT coalesce(step, 10) AS exit, has_invalid_type
    FROM verdicts LEFT JOIN rules ON rule = reason
)
SELECT step, rule, (SELECT count(*) FROM exits WHERE exit >= step) AS rows_in,
    (SELECT count(*) FROM exits WHERE exit = step OR step = 7 AND exit > 7 AND has_invalid_type)
        AS rows_hit,
    (SELECT count(*) FROM exits WHERE exit > step) AS rows_out
FROM rules"""

BANK_QUALITY_SCORECARD = f"""
WITH {CLEANING_CTES},
counters AS (
    SELECT nullif(bank_id, '') AS bank_id, day AS processing_date, count(*) AS total_records,
        count(*) FILTER (reason IS NULL) AS valid_records,
        count(*) FILTER (reason = 'null_critical') AS null_records,
        count(*) FILTER (reason NOT IN ('null_critical', 'duplicate', 'outlier'))
            AS invalid_records,
        count(*) FILTER (reason = 'duplicate') AS duplicate_records,
        count(*) FILTER (reason = 'outlier') AS anomaly_records
    FROM verdicts GROUP BY 1, 2
)
SELECT *, {score("valid_records", "total_records")} AS quality_score,
    {quality_level("valid_records", "total_records")} AS quality_level
FROM counters"""

NULL_PROFILE = f"""
WITH counters AS (
    SELECT column_name, count(*) AS total_rows, count(*) - count(cell) AS null_count,
        count(*) FILTER ({trim_whitespace("cell")} = '') AS blank_count,
        count(*) FILTER ({trim_whitespace("cell")} != '' AND CASE column_name
            WHEN 'amount' THEN NOT {is_number("cell")}
            WHEN 'transaction_date' THEN {parse_timestamp("cell")} IS NULL END) AS unparsable_count
    FROM raw_transactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        transaction_id, bank_id, customer_id, transaction_type, amount, transaction_date,
        description
    ))
    GROUP BY column_name
)
SELECT *, (total_rows - null_count - blank_count - unparsable_count) / total_rows AS usable_share
FROM counters"""

REUSED_IDS = f"""
WITH {CLEANING_CTES}
SELECT transaction_id, count(*) AS transactions, {to_decimal("sum(c)", 25)} AS total_volume,
    to_timestamp(epoch(min(ts))) AS first_used_at, to_timestamp(epoch(max(ts))) AS last_used_at
FROM (SELECT DISTINCT transaction_id, first_copy, c, ts FROM sound WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id HAVING count(*) > 1"""
