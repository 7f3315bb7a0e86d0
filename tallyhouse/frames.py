"""Helpers for creating and transforming DataFrames."""

from collections.abc import Iterable, Mapping
from functools import cache, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@cache
def schema_of(columns: str) -> StructType:
    """The schema of a column list such as ``"bank_id string, total_volume decimal(25,2)"``."""
    return StructType.fromDDL(columns)


def conform_to_schema(rows: DataFrame, columns: str) -> DataFrame:
    """Select, order and cast columns to match a DDL schema string."""
    return rows.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema_of(columns)
        )
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Predicate pushdown inlines a projected expression at every reference in the filter. Spark
    cannot push such a filter through a generator, even one that emits a single row.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed_struct = F.struct(
        *(column.alias(name) for name, column in columns.items())
    )
    return rows.select(
        *(f"`{name}`" for name in passthrough_cols), F.inline(F.array(computed_struct))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], columns: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a job summary, without a Python worker."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema_of(columns)))
    return spark.createDataFrame(table, schema_of(columns))


def create_empty_df(spark: SparkSession, columns: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema_of(columns)
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
