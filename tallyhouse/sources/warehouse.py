"""A directory of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses rows if a job fails midway. Instead, a job writes its rows to new
partition directories, one per table and month, and then commits a small version file listing the
active partitions. Until that file exists, readers and retries see the previous version. Files are
never overwritten or deleted.

    <root>/versions/0000000007.json
    <root>/<table>/<write id>/month_key=202509/part-*.parquet
"""

import json
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_empty_df, union_all
from tallyhouse.functions.calendar import is_in_dates
from tallyhouse.periods import Period, month_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import UNDATED_PARTITION, Table

_commit_lock = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """A commit conflicted with another job's commit. Refresh the warehouse and retry."""


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Clear the given month partitions, or the whole table, and append rows."""

    table: Table
    rows: DataFrame
    months: Collection[int] | None = None


@dataclass(frozen=True)
class ProgressMarker:
    """Record progress atomically with the data, so that a retry can skip completed work."""

    key: str
    value: int | str


type Change = Append | Replace | ProgressMarker


@dataclass
class _TableManifest:
    """A table's data locations: its month partitions and any registered external files."""

    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    replaced_months: list[int] = field(default_factory=list)
    last_id: int | None = 0

    def clear(self, months: Collection[int] | None) -> None:
        if months is None:
            self.folders, self.adopted, self.replaced_months = [], None, []
            return
        self.folders = [
            path for path in self.folders if _parse_partition_month(path) not in months
        ]
        if self.adopted:
            self.replaced_months = sorted({*self.replaced_months, *months})


class Warehouse:
    """A snapshot of the warehouse as of this instance's creation, last refresh or last commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._versions = Folder(spark, self.root / "versions")
        version_files = (
            name for name in self._versions.names() if name.endswith(".json")
        )
        self.version = max(
            (int(name.removesuffix(".json")) for name in version_files), default=0
        )
        self._followers: dict[str, Callable[[], None]] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version, including commits from other jobs."""
        self._move_to(*self._latest())

    def follow(self, name: str, callback: Callable[[], None]) -> None:
        """Run ``callback`` now and on each new version seen, replacing any with the same name."""
        self._followers[name] = callback
        callback()

    def table_names(self) -> list[str]:
        """Return the sorted names of all existing tables."""
        return sorted(self._tables)

    def create(self, *tables: Table) -> None:
        """Create the given tables if they do not exist."""
        self._add_absent({table.name: _TableManifest() for table in tables})

    def adopt(self, paths: Mapping[Table, str]) -> None:
        """Create missing tables from external Parquet data without copying or modifying it."""
        self._add_absent(
            {
                table.name: _TableManifest(adopted=path, last_id=None)
                for table, path in paths.items()
            }
        )

    def read(self, table: Table, period: Period | None = None) -> DataFrame:
        """Read a table, optionally filtered to a period. A missing table reads as empty."""
        if period is None:
            return self.read_months(table, None)
        start_month = month_key(period.first)
        end_month = month_key(period.last)
        manifest = self._tables.get(table.name, _TableManifest())
        partitions = [
            path
            for path in manifest.folders
            if start_month <= _parse_partition_month(path) <= end_month
        ]
        return self._scan(table, partitions).filter(period.contains(table.dated_by))

    def read_months(self, table: Table, months: Collection[int] | None) -> DataFrame:
        """Read exactly the rows that a :class:`Replace` of these months would overwrite."""
        partitions = self._tables.get(table.name, _TableManifest()).folders
        if months is None:
            return self._scan(table, partitions)
        df = self._scan(
            table,
            [path for path in partitions if _parse_partition_month(path) in months],
        )
        if months and UNDATED_PARTITION not in months:
            # Unlike the month key filter, a date range is pushed down to the external file scan.
            df = df.filter(Period.of_months(months).contains(table.dated_by))
        return df.filter(table.in_months(months))

    def read_days(self, table: Table, dates: Collection[date]) -> DataFrame:
        """Read a table's rows for the given dates."""
        months_df = self.read_months(table, set(map(month_key, dates)))
        return months_df.filter(is_in_dates(table.dated_by, dates))

    def commit(self, *changes: Change) -> None:
        """Atomically apply changes to distinct tables.

        Rows are conformed to the table schema, and those without an ``id`` get a unique one.
        """
        writes = {
            change.table.name: change
            for change in changes
            if not isinstance(change, ProgressMarker)
        }
        new_markers = {
            change.key: change.value
            for change in changes
            if isinstance(change, ProgressMarker)
        }
        if len(writes) + len(new_markers) < len(changes):
            raise ValueError("a commit can change each table and each mark only once")
        write_results = run_concurrently(
            self.spark, [partial(self._write, c) for c in writes.values()]
        )
        with _commit_lock:
            version, manifests, markers = self._latest()
            for (name, change), (partitions, last_id) in zip(
                writes.items(), write_results
            ):
                if manifests.get(name) != self._tables.get(name):
                    raise ConcurrentModificationError(
                        f"{name} has changed since it was read"
                    )
                manifest = manifests.setdefault(name, _TableManifest())
                if isinstance(change, Replace):
                    manifest.clear(change.months)
                manifest.folders += partitions
                manifest.last_id = last_id
            self._publish(version + 1, manifests, markers | new_markers)

    def unused_folders(self) -> list[str]:
        """List unreferenced partition directories, either overwritten or orphaned by failed jobs.

        They are safe to delete once no job is running and no reader is using an older version.
        """
        return [
            self.root / path
            for name, manifest in self._tables.items()
            for write_id in self.root.names(name)
            for path in self._month_folders(f"{name}/{write_id}")
            if path not in manifest.folders
        ]

    def _scan(self, table: Table, partitions: list[str]) -> DataFrame:
        manifest = self._tables.get(table.name, _TableManifest())
        reader = self.spark.read.schema(table.schema)
        dfs = (
            [reader.parquet(*(self.root / path for path in partitions))]
            if partitions
            else []
        )
        if manifest.adopted:
            external_df = reader.parquet(manifest.adopted)
            if manifest.replaced_months:
                external_df = external_df.filter(
                    ~table.in_months(manifest.replaced_months)
                )
            dfs.append(external_df)
        return union_all(dfs) if dfs else create_empty_df(self.spark, table.columns)

    def _write(self, change: Change) -> tuple[list[str], int | None]:
        """Write a change to new partition directories; return them and the table's maximum id."""
        table = change.table
        df = table.conform(change.rows).withColumn("month_key", table.month_key())
        if table.dated_by:
            # Sort by date so that Parquet readers can skip row groups when filtering on it.
            df = df.sortWithinPartitions("month_key", F.expr(table.dated_by))
        last_id, id_observation = None, Observation()
        if "id" in table.schema.names:
            last_id = self._last_id(table)
            id_expr = F.expr(
                f"coalesce(id, {last_id + 1}L + monotonically_increasing_id())"
            )
            df = df.withColumn("id", id_expr).observe(
                id_observation, F.max("id").alias("highest")
            )
        write_dir = f"{table.name}/{uuid.uuid4().hex}"
        df.write.partitionBy("month_key").parquet(self.root / write_dir)
        if last_id is not None:
            last_id = max(last_id, id_observation.get["highest"] or 0)
        return self._month_folders(write_dir), last_id

    def _month_folders(self, write_dir: str) -> list[str]:
        names = self.root.names(write_dir)
        return [
            f"{write_dir}/{name}" for name in names if name.startswith("month_key=")
        ]

    def _last_id(self, table: Table) -> int:
        last_id = self._tables.get(table.name, _TableManifest()).last_id
        return (
            (self.read(table).agg(F.max("id")).first()[0] or 0)
            if last_id is None
            else last_id
        )

    def _add_absent(self, new_manifests: dict[str, _TableManifest]) -> None:
        with _commit_lock:
            version, manifests, markers = self._latest()
            if new_manifests.keys() - manifests.keys():
                self._publish(version + 1, new_manifests | manifests, markers)

    def _latest(self) -> tuple[int, dict[str, _TableManifest], dict[str, int | str]]:
        version = self.version
        while self._versions.has(_version_file_name(version + 1)):
            version += 1
        if version == 0:
            return 0, {}, {}
        metadata = json.loads(self._versions.read_text(_version_file_name(version)))
        manifests = {
            name: _TableManifest(**entry) for name, entry in metadata["tables"].items()
        }
        return version, manifests, metadata["marks"]

    def _publish(
        self,
        version: int,
        manifests: dict[str, _TableManifest],
        markers: dict[str, int | str],
    ) -> None:
        entries = {name: asdict(manifest) for name, manifest in manifests.items()}
        metadata_json = json.dumps({"tables": entries, "marks": markers}, indent=1)
        try:
            self._versions.write_text(_version_file_name(version), metadata_json)
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"another job has written version {version}"
            ) from error
        self._move_to(version, manifests, markers)

    def _move_to(
        self,
        version: int,
        manifests: dict[str, _TableManifest],
        markers: dict[str, int | str],
    ) -> None:
        version_changed = version != self.version
        self.version, self._tables, self.marks = version, manifests, markers
        if version_changed:
            for callback in self._followers.values():
                callback()


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_month(path: str) -> int:
    return int(path.rpartition("=")[2])
