"""Parse uploaded CSV files, each stored as a single text value with its own header.

Spark's CSV reader applies one header to all files. These files have different schemas, so they are
parsed with regular expressions inside the JVM instead. All quantifiers are possessive, so matching
takes linear time and constant stack space regardless of field length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import evaluate_once
from tallyhouse.settings import REQUIRED_COLUMNS

UPLOAD_COLUMNS = (
    "transaction_id",
    "bank_id",
    "customer_id",
    "transaction_type",
    "amount",
    "transaction_date",
    "description",
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def split_files(
    uploads: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Split files into ``header`` and ``records``, adding ``missing_columns`` and ``is_valid``."""
    lines = F.expr(
        f"array_remove(regexp_extract_all(csv_text, r'{_RECORD_PATTERN}'), '')"
    )
    header = f"transform({_split_fields_sql('get(lines, 0)')}, field -> {_unquote_sql('field')})"
    required_sql = ", ".join(f"'{name}'" for name in required_cols)
    return (
        evaluate_once(
            uploads.select("upload_id", "file_name", lines.alias("lines")),
            header=F.expr(f"coalesce({header}, array())"),
            records=F.expr("slice(lines, 2, size(lines))"),
        )
        .drop("lines")
        .selectExpr(
            "*",
            f"array_join(array_except(array({required_sql}), header), ',') AS missing_columns",
        )
        .selectExpr("*", "missing_columns = '' AND size(records) > 0 AS is_valid")
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Report the missing columns, record count and ragged record count of each split file."""
    ragged_sql = f"filter(records, record -> size({_split_fields_sql('record')}) != size(header))"
    return files.selectExpr(
        "upload_id",
        "file_name",
        "missing_columns",
        "bigint(size(records)) AS record_count",
        f"bigint(size({ragged_sql})) AS ragged_count",
        "is_valid",
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """Explode split files into numbered records, mapping fields to columns by header name.

    Missing and empty fields become null. ``problem`` is set for an invalid file, which yields one
    row, and for a record with more fields than its header, whose raw ``text`` is preserved.
    """
    column_indexes = {
        f"{name}_at": F.expr(f"int(array_position(header, '{name}')) - 1")
        for name in UPLOAD_COLUMNS
    }
    file_error_sql = """CASE WHEN missing_columns != '' THEN concat('missing ', missing_columns)
        WHEN NOT is_valid THEN 'no records' END"""
    layout = {
        "width": F.size("header"),
        "problem": F.expr(file_error_sql),
        **column_indexes,
    }
    records = evaluate_once(files, **layout).selectExpr(
        "upload_id",
        *layout,
        "posexplode_outer(IF(is_valid, records, NULL)) AS (position, record)",
    )
    parsed = evaluate_once(
        records, fields=F.expr(_split_fields_sql("record"))
    ).selectExpr(
        "upload_id",
        "position + 1L AS record_no",
        *(f"get(fields, {name}_at) AS {name}" for name in UPLOAD_COLUMNS),
        "coalesce(problem, IF(size(fields) > width, 'too many fields', NULL)) AS problem",
        "IF(size(fields) > width, record, NULL) AS text",
    )
    return parsed.withColumns(
        {c: F.expr(f"nullif({_unquote_sql(c)}, '')") for c in UPLOAD_COLUMNS}
    )


def _split_fields_sql(record: str) -> str:
    quote_aware_split = (
        f"regexp_extract_all(concat({record}, ','), r'({_FIELD_PATTERN}),')"
    )
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF({field} LIKE '"%"', {unquoted}, {field})"""
