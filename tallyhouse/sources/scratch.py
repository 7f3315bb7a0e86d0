"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import TemporaryFolder

_application_scratch_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_scratch_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, cleaned up when the enclosing scratch scope or the application ends."""
    folder = _scoped_scratch_folder.get()
    if folder is None:
        checkpoint_dir = get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_scratch_folders:
            _application_scratch_folders[cache_key] = TemporaryFolder(
                spark, checkpoint_dir
            )
        folder = _application_scratch_folders[cache_key]
    return folder / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so that it doesn't accumulate during long runs."""
    with TemporaryFolder(spark, get_checkpoint_dir(spark)) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it as a Parquet table that survives executor loss.

    Downstream steps benefit from column pruning, and Spark plans joins from the table's actual
    size, so it is broadcast only if it really is small.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as Parquet and read them back. The path must not already exist."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
