"""Column, unique-key and foreign-key constraints that Parquet itself does not enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.frames import union_all
from tallyhouse.sources.tables import Table


def with_violations(df: DataFrame, table: Table) -> DataFrame:
    """Add ``violations``: a (column_name, rule) pair for each column constraint a row violates.

    Strings are compared exactly, and a null can only violate ``not_null``.
    """
    return df.withColumn("violations", _column_violations(df, table))


def split_valid_invalid(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Return the rows that meet the column constraints, and the invalid rows with a ``reason``."""
    checked = with_violations(df, table)
    reason = "array_join(transform(violations, v -> concat(v.column_name, ': ', v.rule)), ', ')"
    invalid_df = checked.filter("size(violations) > 0").withColumn(
        "reason", F.expr(reason)
    )
    return checked.filter("size(violations) = 0").drop("violations"), invalid_df.drop(
        "violations"
    )


def list_violations(
    df: DataFrame, existing_df: DataFrame, table: Table, row_id: str
) -> DataFrame:
    """Return one row per incoming row, column and violated constraint.

    A row violates ``unique`` if its key is in ``existing_df`` or in a row with a lower ``row_id``.
    """
    key_cols = list(table.key)
    incoming_keys = df.select(row_id, *key_cols).dropna(subset=key_cols)
    by_key = union_all([incoming_keys, existing_df.select(*key_cols)]).groupBy(
        *key_cols
    )
    first_ids = by_key.agg(
        F.expr(f"IF(count({row_id}) = count(*), min({row_id}), NULL) AS owner")
    )
    duplicates = (
        incoming_keys.join(first_ids, key_cols)
        .filter(f"{row_id} IS DISTINCT FROM owner")
        .selectExpr(
            row_id, f"'{', '.join(key_cols)}' AS column_name", "'unique' AS rule"
        )
    )
    return (
        with_violations(df, table)
        .select(row_id, F.inline("violations"))
        .unionByName(duplicates)
    )


def audit_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """List column and unique-key constraint violations in stored tables, by row ``id``."""
    return union_all(
        list_violations(df, df.filter("false"), table, "id").select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, df in tables.items()
    )


def filter_registered_banks(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the rows whose bank has a profile, active or not."""
    return df.join(profiles.select("bank_id"), "bank_id", "left_semi")


def find_orphan_rows(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the rows whose non-null ``bank_id`` has no matching profile."""
    non_null_df = df.filter("bank_id IS NOT NULL")
    return non_null_df.join(profiles.select("bank_id"), "bank_id", "left_anti")


def union_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several tables, tagging each row with its ``table_name``."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), *columns)
        for name, df in tables.items()
    )


def _column_violations(df: DataFrame, table: Table) -> Column:
    def col_ref(name: str) -> str:
        return f"`{name}`" if name in df.columns else "NULL"

    decimals = {
        f.name: f.dataType for f in table.schema if isinstance(f.dataType, DecimalType)
    }
    checks = [
        *((name, "not_null", f"{col_ref(name)} IS NULL") for name in table.required),
        *(
            (n, "length", f"length({col_ref(n)}) > {limit}")
            for n, limit in table.max_lengths.items()
        ),
        *(
            (n, "enum", f"{col_ref(n)} NOT IN {allowed}")
            for n, allowed in table.allowed.items()
        ),
        *(
            (
                name,
                "precision",
                f"abs({col_ref(name)}) >= {10 ** (dtype.precision - dtype.scale)}BD",
            )
            for name, dtype in decimals.items()
        ),
    ]
    violation_exprs = ", ".join(
        f"IF({condition}, struct('{name}' AS column_name, '{rule}' AS rule), NULL)"
        for name, rule, condition in checks
    )
    return F.expr(f"array_compact(array({violation_exprs}))")
