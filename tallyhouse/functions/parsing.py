"""Strict parsing of raw string fields received from banks."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)
AMOUNT_CEILING = 10**13

_NUMBER = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_PLAIN_NUMBER = r"^[0-9]{1,12}+\.[0-9][0-9]\z"
_POSITIVE_NUMBER = r"^\+?[0.]*+[1-9]"
_TIMESTAMP = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?+\z"
)


def trim_whitespace(text: str) -> Column:
    """Trim Unicode whitespace from both ends. Spark's ``trim`` only removes ASCII spaces."""
    # Trimming a character set is slow, so skip it when both ends are visible ASCII.
    last_byte = f"substring(binary({text}), -1)"
    has_visible_ends = (
        f"{text} >= '!' AND {text} < '~' AND {last_byte} BETWEEN X'21' AND X'7E'"
    )
    return F.when(F.expr(has_visible_ends), F.expr(text)).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def is_number(text: Column) -> Column:
    """Check whether a trimmed string is a decimal number.

    Values such as ``NaN``, ``inf``, ``12d`` and ``1,000`` do not match.
    """
    return text.rlike(_NUMBER)


def parse_amount(text: str) -> Column:
    """Parse a trimmed string as a decimal with scale 24, returning null if it is not numeric.

    Excess digits are handled with round-to-odd, so rounding to cents and comparing with limits
    give the same results as at full precision. Values that overflow or underflow are clamped to
    the nearest value that is still out of range or still positive, so ``1e400`` is rejected as
    out of range rather than malformed.
    """
    return F.expr(f"""
        CAST(CASE
            WHEN {text} RLIKE r'{_PLAIN_NUMBER}' THEN {text}
            WHEN NOT {text} RLIKE r'{_NUMBER}' THEN NULL
            WHEN abs(double({text})) >= {AMOUNT_CEILING}
                THEN IF(startswith({text}, '-'), '-{AMOUNT_CEILING}', '{AMOUNT_CEILING}')
            WHEN abs(double({text})) < 1e-24
                THEN IF({text} RLIKE r'{_POSITIVE_NUMBER}', '1e-24', '0')
            ELSE {_round_to_odd(text, 24)}
        END AS decimal(38,24))""")


def is_amount_in_range(amount_col: str, minimum: Decimal, maximum: Decimal) -> Column:
    """Check whether a parsed amount is positive and within the inclusive bounds."""
    low, high = (f"CAST('{limit}' AS decimal(38,24))" for limit in (minimum, maximum))
    return F.expr(
        f"{amount_col} {f'>= {low}' if minimum else f'> {low}'} AND {amount_col} <= {high}"
    )


def parse_timestamp(text: str) -> Column:
    """Parse a trimmed ``yyyy-MM-dd`` string, with an optional time after a space or ``T``, as UTC.

    Other formats and invalid dates return null. The session time zone is ignored.
    """
    epoch_seconds = (
        f"bigint(try_cast({text} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01')"
    )
    return F.expr(
        f"IF({text} RLIKE r'{_TIMESTAMP}', timestamp_seconds({epoch_seconds}), NULL)"
    )


def _round_to_odd(text: str, places: int) -> str:
    """Build SQL that truncates a numeric string to ``places`` decimal places.

    The last retained digit is made odd if any discarded digit is nonzero.
    """
    mantissa = f"translate(substring_index(upper({text}), 'E', 1), '+-', '')"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)') AS int), 0)"
    digits = f"concat('0', replace({mantissa}, '.'))"
    precision = (
        f"(1 + length(substring_index({mantissa}, '.', 1)) + {exponent} + {places})"
    )
    return f"""IF(substring({digits}, {precision} + 1) RLIKE '[1-9]',
        concat(IF(startswith({text}, '-'), '-', ''), left({digits}, {precision} - 1),
            translate(substring({digits}, {precision}, 1), '02468', '13579'), 'e-{places}'),
        {text})"""
