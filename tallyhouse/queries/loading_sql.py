"""DuckDB reference SQL for the results of loading the daily files."""

from tallyhouse.queries.anomalies_sql import detection_ctes
from tallyhouse.queries.exact_sql import (
    to_cents,
    to_decimal,
    divide_half_even,
    parse_millionths,
    root,
    scaled_variance,
    score,
    parse_timestamp,
)

# Parsed records from the daily files. ``x`` is the amount in millionths.
RECORDS_CTES = f"""
parsed AS (
    SELECT file_date, nullif(bank_id, '') AS bank_id, nullif(customer_id, '') AS customer_id,
        nullif(transaction_type, '') AS transaction_type, {parse_millionths("amount")} AS x,
        transaction_date != '' AS has_date, created_at != '' AS has_creation,
        CAST({parse_timestamp("transaction_date")} AS DATE) AS day, {parse_timestamp("created_at")} AS created
    FROM daily_feed
),
records AS (
    SELECT *, day AS transaction_date,
        bank_id IS NOT NULL AND customer_id IS NOT NULL
            AND coalesce(x > 0 AND x <= 1000000000000, false) AS kept,
        coalesce(has_date AND day IS NULL OR has_creation AND created IS NULL, false) AS unreadable
    FROM parsed
)"""

# Per-file rollups, the bank-days inserted by a backfill, and the resulting table.
BACKFILL_CTES = f"""
{RECORDS_CTES},
files AS (
    SELECT file_date, bool_or(kept AND unreadable) AS failed,
        {score("count(*) FILTER (kept)", "count(*)")} AS data_quality_score
    FROM records GROUP BY file_date
),
sums AS (
    SELECT file_date, bank_id, transaction_date, sum(x) AS total, count(*) AS k,
        {scaled_variance("x")} AS spread, count(DISTINCT customer_id) AS unique_customers,
        coalesce(CAST(to_json(histogram(transaction_type)) AS VARCHAR), '{{}}') AS types
    FROM records WHERE kept AND day IS NOT NULL GROUP BY file_date, bank_id, transaction_date
),
rollups AS (
    SELECT bank_id, transaction_date, {to_decimal(divide_half_even("total", "10000"), 25)} AS total_volume,
        k AS transaction_count, {to_decimal(divide_half_even("total", "10000 * k"))} AS avg_transaction_value,
        {to_decimal(root("spread", "100000000::HUGEINT * k * (k - 1)", even=True))}
            AS std_transaction_value,
        unique_customers, types AS transaction_type_breakdown, data_quality_score, file_date
    FROM sums JOIN files USING (file_date) WHERE NOT failed
),
first_rollups AS (
    SELECT * FROM rollups
    QUALIFY row_number() OVER (PARTITION BY bank_id, transaction_date ORDER BY file_date) = 1
),
inserted AS (
    SELECT * FROM first_rollups ANTI JOIN daily_bank_aggregates USING (bank_id, transaction_date)
),
loaded AS (
    SELECT *, {to_cents("total_volume")} AS v
    FROM (SELECT * FROM daily_bank_aggregates UNION ALL BY NAME SELECT * FROM inserted)
)"""

DAILY_INSERTIONS = f"""
WITH {BACKFILL_CTES}
SELECT * EXCLUDE (file_date)
FROM rollups ANTI JOIN daily_bank_aggregates USING (bank_id, transaction_date)
WHERE file_date = DATE '2025-10-01'"""

FILE_ROLLUPS = f"WITH {BACKFILL_CTES} SELECT * FROM rollups"

BACKFILL_INSERTIONS = f"WITH {BACKFILL_CTES} SELECT * FROM inserted"

DATABASE_ROWS = f"""
WITH {BACKFILL_CTES}
SELECT * EXCLUDE (file_date) FROM first_rollups
WHERE regexp_full_match(bank_id, '[A-Z0-9]{{1,50}}')"""

LATE_ROW_CHANGES = f"""
WITH {BACKFILL_CTES},
late AS (
    SELECT bank_id, transaction_date, CAST(sum(total_volume) AS DECIMAL(25,2)) AS late_volume,
        CAST(sum(transaction_count) AS BIGINT) AS late_count, max(file_date) AS last_file_date
    FROM rollups ANTI JOIN inserted USING (bank_id, transaction_date, file_date)
    WHERE transaction_date < file_date GROUP BY bank_id, transaction_date
),
merged AS (
    SELECT late.*, v + {to_cents("late_volume")} AS total, transaction_count + late_count AS k
    FROM late JOIN loaded USING (bank_id, transaction_date)
)
SELECT bank_id, transaction_date, late_volume, late_count, {to_decimal("total", 25)} AS total_volume,
    k AS transaction_count, {to_decimal(divide_half_even("total", "k"))} AS avg_transaction_value,
    last_file_date
FROM merged"""

NIGHTLY_ALERTS = f"""
WITH {BACKFILL_CTES}, {detection_ctes("loaded")}
SELECT transaction_date, bank_id, bank_name, file_date, anomaly_severity,
    total_volume AS actual_value, expected_range_min, expected_range_max, z_score
FROM detections JOIN inserted USING (bank_id, transaction_date)
    JOIN bank_profiles USING (bank_id)"""

FILE_AUDIT = f"""
WITH {RECORDS_CTES},
expected AS (
    SELECT CAST(range AS DATE) AS file_date
    FROM range(DATE '2025-09-27', DATE '2025-10-12', INTERVAL 1 DAY)
),
counters AS (
    SELECT file_date, count(kept) AS rows_read, count(*) FILTER (kept) AS rows_kept,
        count(*) FILTER (kept AND unreadable) AS broken_date_rows,
        count(*) FILTER (kept AND day < file_date) AS late_rows,
        count(*) FILTER (kept AND day > file_date) AS early_rows,
        {score("count(*) FILTER (kept)", "count(kept)")} AS quality_score
    FROM records FULL JOIN expected USING (file_date) GROUP BY file_date
)
SELECT *, CASE WHEN rows_read = 0 THEN 'MISSING' WHEN broken_date_rows > 0 THEN 'FAILED'
    WHEN quality_score < 80 THEN 'LOW_QUALITY' ELSE 'OK' END AS status
FROM counters"""

RECONCILIATION = f"""
WITH {BACKFILL_CTES},
outcomes AS (
    SELECT records.file_date, IF(kept, x, NULL) AS x,
        CASE WHEN NOT kept THEN 'dropped' WHEN failed THEN 'file_failed'
            WHEN day IS NULL THEN 'undated' WHEN loaded.file_date IS NULL THEN 'already_stored'
            WHEN loaded.file_date < records.file_date THEN 'superseded' ELSE 'loaded' END AS outcome
    FROM records JOIN files USING (file_date) LEFT JOIN loaded USING (bank_id, transaction_date)
)
SELECT file_date, outcome, count(*) AS row_count,
    {to_decimal(divide_half_even("sum(x)", "10000"), 25)} AS volume
FROM outcomes GROUP BY file_date, outcome"""

POST_LOAD_CHECK = """
WITH expected AS (
    SELECT CAST(range AS DATE) AS transaction_date
    FROM range(DATE '2024-09-01', DATE '2025-10-01', INTERVAL 1 DAY)
)
SELECT transaction_date, count(id) AS record_count, avg(data_quality_score) AS avg_quality,
    CASE WHEN count(id) = 0 THEN 'FAIL' WHEN sum(data_quality_score - 80) >= 0 THEN 'PASS'
        ELSE 'WARN' END AS status
FROM daily_bank_aggregates FULL JOIN expected USING (transaction_date) GROUP BY transaction_date"""

BANK_ID_COLLISIONS = """
WITH ids AS (
    SELECT bank_id, upper(strip_accents(rtrim(bank_id, ' '))) AS folded_id, count(*) AS row_count
    FROM daily_feed WHERE bank_id IS NOT NULL GROUP BY bank_id
)
SELECT *, count(*) OVER (PARTITION BY folded_id) AS spellings,
    row_number() OVER (PARTITION BY folded_id ORDER BY row_count DESC, bank_id) = 1 AS is_main
FROM ids WHERE folded_id != '' QUALIFY spellings > 1"""

CHECKED_RUNS = f"""
WITH {BACKFILL_CTES},
held AS (SELECT * FROM first_rollups WHERE regexp_full_match(bank_id, '[A-Z0-9]{{1,50}}')),
runs AS (
    SELECT file_date AS run_date, failed
    FROM files FULL JOIN (
        SELECT CAST(range AS DATE) AS file_date
        FROM range(DATE '2025-09-27', DATE '2025-10-12', INTERVAL 1 DAY)
    ) USING (file_date)
)
SELECT run_date, CASE WHEN failed THEN 'FAILED' WHEN NOT failed THEN 'LOADED' ELSE 'MISSING' END
        AS file_status,
    (SELECT count(*) FROM held added WHERE added.file_date = run_date) AS rows_inserted,
    count(bank_id) AS record_count, avg(data_quality_score) AS avg_quality,
    CASE WHEN count(bank_id) = 0 THEN 'FAIL' WHEN sum(data_quality_score - 80) < 0 THEN 'WARN'
        ELSE 'PASS' END AS status
FROM runs LEFT JOIN held ON transaction_date = run_date AND file_date <= run_date
GROUP BY run_date, failed"""

LOAD_HEALTH = f"""
WITH entries AS (
    SELECT *, row_number() OVER (
        PARTITION BY processing_date, bank_id ORDER BY processed_at DESC NULLS LAST, id DESC
    ) = 1 AS is_final
    FROM data_quality_log
),
dates AS (
    SELECT processing_date, count(*) FILTER (is_final) AS loads,
        count(*) FILTER (NOT is_final) AS retries,
        count(*) FILTER (is_final AND run_status = 'FAILED') AS failed_loads,
        count(*) FILTER (is_final AND run_status = 'PARTIAL') AS partial_loads,
        sum(total_records_processed) FILTER (is_final AND valid_records IS NOT NULL) AS whole,
        sum(valid_records) FILTER (is_final AND total_records_processed IS NOT NULL) AS part,
        sum(processing_duration_seconds) AS spent
    FROM entries GROUP BY processing_date
)
SELECT * EXCLUDE (whole, part, spent), CAST(whole AS BIGINT) AS records_processed,
    CAST(part AS BIGINT) AS valid_records,
    {to_decimal(divide_half_even("10000 * part", "whole"))} AS quality_score,
    100 * part / nullif(whole, 0) > 95 AS meets_target, CAST(spent AS BIGINT) AS duration_seconds
FROM dates"""
