"""SQL expression builders with exact rounding for the reference queries.

DuckDB divides decimals in floating point, so the reference queries use integer cents instead.
"""


def to_cents(amount: str) -> str:
    """Convert an amount with two decimal places to integer cents."""
    return f"CAST(CAST({amount} AS DECIMAL(30,2)) * 100 AS HUGEINT)"


def to_decimal(unscaled: str, precision: int = 15, scale: int = 2) -> str:
    """Convert an unscaled integer (cents by default) to a decimal."""
    unit = f"0.{'0' * (scale - 1)}1"
    return f"CAST(CAST({unscaled} AS DECIMAL(30,0)) * {unit} AS DECIMAL({precision},{scale}))"


def divide_half_up(dividend: str, divisor: str) -> str:
    """Divide integers, rounding ties away from zero; null if the divisor is 0."""
    num = f"abs({dividend})"
    den = f"nullif(abs({divisor}), 0)"
    return (
        f"(sign({dividend}) * sign({divisor}) * ((2 * {num} + {den}) // (2 * {den})))"
    )


def divide_half_even(dividend: str, divisor: str) -> str:
    """Divide integers, rounding ties to even; null if the divisor is 0."""
    num = f"abs({dividend})"
    den = f"nullif(abs({divisor}), 0)"
    tie_adj = f"CAST((2 * {num}) % (4 * {den}) = {den} AS INTEGER)"
    return f"(sign({dividend}) * sign({divisor}) * ((2 * {num} + {den}) // (2 * {den}) - {tie_adj}))"


def root(dividend: str, divisor: str, even: bool) -> str:
    """Compute the square root of a ratio of integers, rounded half-even or half-up."""
    floored = f"CAST(floor(sqrt(({dividend}) / nullif({divisor}, 0))) AS HUGEINT)"
    midpoint_cmp = f"sign(4 * ({dividend}) - (2 * {floored} + 1) * (2 * {floored} + 1) * ({divisor}))"
    tie_adj = f"{floored} % 2" if even else "1"
    return f"({floored} + CASE {midpoint_cmp} WHEN 1 THEN 1 WHEN 0 THEN {tie_adj} ELSE 0 END)"


def scaled_variance(expr: str, over_clause: str = "") -> str:
    """Build an aggregate for the population variance multiplied by the squared count."""
    total = f"sum({expr}) {over_clause}"
    return f"(count({expr}) {over_clause} * sum({expr} * {expr}) {over_clause} - {total} * {total})"


def format_money(cents: str) -> str:
    """Format integer cents as a string such as ``1,234.50``."""
    whole = f"CAST(abs({cents}) // 100 AS BIGINT)"
    fraction = f"CAST(abs({cents}) % 100 AS BIGINT)"
    return (
        f"(IF({cents} < 0, '-', '') || format('{{:,}}.{{:02d}}', {whole}, {fraction}))"
    )


def score(count: str, total: str) -> str:
    """Compute ``count`` as a percentage of ``total``, to two decimal places."""
    return to_decimal(divide_half_even(f"10000 * {count}", total), 5)


def quality_level(count: str, total: str) -> str:
    """Map the ratio of ``count`` to ``total`` to a quality level."""
    return f"""CASE WHEN {total} = 0 THEN 'POOR' WHEN 100 * {count} >= 95 * {total} THEN 'EXCELLENT'
        WHEN 100 * {count} >= 85 * {total} THEN 'GOOD'
        WHEN 100 * {count} >= 75 * {total} THEN 'ACCEPTABLE' ELSE 'POOR' END"""


def trim_whitespace(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def is_number(expr: str) -> str:
    """Check whether a string is a decimal number."""
    return rf"regexp_full_match({trim_whitespace(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def parse_millionths(expr: str) -> str:
    """Parse an amount string into integer millionths."""
    amount = f"TRY_CAST({trim_whitespace(expr)} AS DECIMAL(30,6))"
    return f"CASE WHEN {is_number(expr)} THEN CAST({amount} * 1000000 AS HUGEINT) END"


def parse_timestamp(expr: str) -> str:
    """Parse a UTC date or datetime string into a timestamp without a time zone."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"""CASE WHEN regexp_full_match({trim_whitespace(expr)}, '{pattern}')
        AND {trim_whitespace(expr)} NOT LIKE '0000%' THEN TRY_CAST({trim_whitespace(expr)} AS TIMESTAMP) END"""


def timestamp_literal(utc_timestamp: str) -> str:
    """Build a UTC timestamp literal."""
    return f"TIMESTAMPTZ '{utc_timestamp}+00'"


# Stored bank-days with volume, mean and score in hundredths, plus the subset for registered banks.
BANK_DAYS_CTES = f"""
days AS (
    SELECT *, {to_cents("total_volume")} AS v, {to_cents("avg_transaction_value")} AS m,
        {to_cents("data_quality_score")} AS q
    FROM daily_bank_aggregates
),
registered AS (
    SELECT days.*, bank_name, size_multiplier, volatility, {divide_half_even("q", "10")} AS tenths,
        CASE WHEN size_multiplier > 1.5 THEN 'Large' WHEN size_multiplier > 1.0 THEN 'Medium'
            ELSE 'Small' END AS market_segment
    FROM days JOIN bank_profiles USING (bank_id)
)"""
