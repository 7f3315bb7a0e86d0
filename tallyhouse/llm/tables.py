"""Materialize intermediate tables for corpus jobs in the cluster's shared scratch directory."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import new_scratch_path, scratch_scope

# Keep row groups small: a row may hold megabytes of tokens, and readers decode a whole row group.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, "corpus")
    with scratch_scope(spark), _shuffle_cleanup_enabled(spark):
        return materialize(build_df(), path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
