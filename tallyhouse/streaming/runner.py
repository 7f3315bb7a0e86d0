"""Run streaming queries that write to the warehouse with exactly-once semantics."""

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.frames import schema_of
from tallyhouse.sources.csv_files import MAX_BATCH_BYTES, ArrivingFiles, FileBatch
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Change, ProgressMarker, Warehouse

logger = logging.getLogger(__name__)


class CheckpointMismatchError(RuntimeError):
    """A stream's checkpoint does not match the progress recorded in the warehouse."""


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    columns: str,
    max_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files that land in a directory or its subdirectories as a stream.

    Each micro-batch reads the oldest pending files up to ``max_bytes``, but always at least one.
    The remaining files are deferred to later batches.
    """
    reader = spark.readStream.schema(schema_of(columns))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(folder)


def start(
    name: str,
    source: DataFrame | ArrivingFiles,
    warehouse: Warehouse,
    changes_for: (
        Callable[[DataFrame], Iterable[Change]]
        | Callable[[FileBatch], Iterable[Change]]
    ),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the changes for each micro-batch of rows or batch of daily files.

    The batch ID is committed atomically with the changes. After a restart, Spark replays the
    unfinished batch, and the ID shows whether it was already applied. If ``every`` gives a trigger
    interval, such as ``"1 minute"``, the query keeps running; otherwise it stops after processing
    all available data.
    """
    progress = _StreamProgress(warehouse, name)

    def process_row_batch(batch_df: DataFrame, batch_id: int) -> None:
        if progress.is_new(batch_id):
            with scratch_scope(warehouse.spark):
                warehouse.commit(*changes_for(batch_df), *progress.marks(batch_id))

    def process_file_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"through/{name}"
        is_new = progress.is_new(batch_id)
        last_committed_date = (
            date.min if is_new else date.fromisoformat(warehouse.marks[progress_key])
        )
        date_chunks = list(source.instalments(batch_df, after=last_committed_date))
        if is_new and not date_chunks:
            warehouse.commit(
                *progress.marks(batch_id),
                ProgressMarker(progress_key, str(last_committed_date)),
            )
        for dates in date_chunks:
            file_batch = source.files.receive(dates)
            markers = [
                *progress.marks(batch_id),
                ProgressMarker(progress_key, str(dates[-1])),
            ]
            for file_date, reason in file_batch.refused.items():
                logger.error("%s refuses the file of %s: %s", name, file_date, reason)
                markers.append(ProgressMarker(f"refused/{name}/{file_date}", reason))
            with scratch_scope(warehouse.spark):
                warehouse.commit(*changes_for(file_batch), *markers)

    if isinstance(source, ArrivingFiles):
        writer = source.stream.writeStream.foreachBatch(process_file_batch)
    else:
        writer = source.writeStream.foreachBatch(process_row_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.root / progress.checkpoint
    ).start()


@dataclass(frozen=True)
class _StreamProgress:
    """A stream's committed progress, as recorded in the warehouse."""

    warehouse: Warehouse
    name: str

    @property
    def checkpoint(self) -> str:
        return f"streams/{self.name}"

    def is_new(self, batch_id: int) -> bool:
        """Return True if the batch follows the last committed one, or False if it is a replay.

        Batch IDs restart at 0 with a new checkpoint, so the query ID must also match.
        """
        self.warehouse.refresh()
        markers = self.warehouse.marks
        query_id = self._query_id()
        last_batch_id = markers.get(f"batch/{self.name}", -1)
        if markers.get(
            f"query/{self.name}", query_id
        ) != query_id or batch_id - last_batch_id not in (0, 1):
            raise CheckpointMismatchError(
                f"{self.warehouse.root / self.checkpoint} does not continue batch {last_batch_id} of the"
                " warehouse, so rows would be lost or counted twice; restore both from one backup,"
                " or replay the files into a new warehouse"
            )
        return batch_id > last_batch_id

    def marks(self, batch_id: int) -> list[ProgressMarker]:
        return [
            ProgressMarker(f"batch/{self.name}", batch_id),
            ProgressMarker(f"query/{self.name}", self._query_id()),
        ]

    def _query_id(self) -> str:
        return json.loads(self.warehouse.root.read_text(f"{self.checkpoint}/metadata"))[
            "id"
        ]
