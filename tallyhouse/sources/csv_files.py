"""Read and write CSV files with headers, and folders containing one such file per date.

Spark writes in parallel, so an output ``name.csv`` is a folder of part files, each with a header.
All readers in this module accept either a single file or such a folder.

A CSV file is splittable only if no quoted field contains a line break. Readers therefore pre-scan
the files as text, which is splittable and much cheaper than parsing, and use multiline mode only
where needed.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_empty_df, schema_of, union_all
from tallyhouse.sources.files import Folder, create_staging_folder

# Limits how much of a backlog a stream processes in one commit.
MAX_BATCH_BYTES = 256 << 30

# Quotes are escaped by doubling them, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"^\uFEFF?+{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV. The path must not already exist."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema_ddl: str | None = None,
    multiline: bool | None = None,
    row_number: str | None = None,
) -> DataFrame:
    """Read CSV with the given schema, or as string columns named by the header if none is given.

    A header that does not match the schema is an error. ``multiline`` specifies whether fields
    contain line breaks. If it is None and line breaks are detected, the rows are rebalanced across
    partitions after reading. ``row_number`` names a column that increases monotonically in file
    order, and is added if missing.
    """
    has_line_breaks = False
    if multiline is None:
        has_line_breaks = (
            not spark.read.text(path).filter(_is_partial_record()).isEmpty()
        )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline or has_line_breaks, enforceSchema=False
    )
    df = (reader.schema(schema_of(schema_ddl)) if schema_ddl else reader).csv(path)
    if row_number and row_number not in df.columns:
        df = df.withColumn(row_number, F.monotonically_increasing_id())
    return df.hint("rebalance") if has_line_breaks else df


def _is_partial_record() -> Column:
    """Return a predicate matching lines with unclosed or malformed quotes."""
    return F.col("value").contains('"') & ~F.col("value").rlike(
        _COMPLETE_RECORD_PATTERN
    )


@dataclass(frozen=True)
class FileBatch:
    """Records from a batch of daily files. ``refused`` maps rejected file dates to reasons."""

    records: DataFrame
    refused: Mapping[date, str]


@dataclass(frozen=True)
class DatedFiles:
    """A folder of files named ``<prefix>_<date>.csv``, with the date exposed as ``file_date``."""

    folder: Folder
    prefix: str
    columns: str

    def name(self, day: date | str) -> str:
        """Return the file name for the given date."""
        return f"{self.prefix}_{day}.csv"

    def dates(self) -> list[date]:
        """Return the dates that have a file, oldest first."""
        matches = (re.fullmatch(self._pattern, name) for name in self.folder.names())
        return [date.fromisoformat(match[1]) for match in matches if match]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the files for the given dates (default: all), raising on an invalid header."""
        batch = self.receive(self.dates() if dates is None else dates)
        if errors := [
            f"{self.name(day)}: {reason}" for day, reason in batch.refused.items()
        ]:
            raise ValueError("; ".join(errors))
        return batch.records

    def receive(self, dates: Iterable[date]) -> FileBatch:
        """Read the files for the given dates, rejecting those with an invalid header."""
        spark = self.folder.spark
        file_checks = self._look_through(list(dates))
        reason = f"the header is not {','.join(schema_of(self.columns).names)}"
        rejected = {
            day: reason
            for day, (header_valid, _) in file_checks.items()
            if not header_valid
        }
        dfs = [create_empty_df(spark, f"{self.columns}, file_date date")]
        for multiline in (False, True):
            if paths := self._paths(
                day for day in file_checks if file_checks[day] == (True, multiline)
            ):
                df = read_csv(spark, paths, self.columns, multiline)
                dated_df = df.select("*", self._date_in("_metadata.file_path"))
                dfs.append(dated_df.hint("rebalance") if multiline else dated_df)
        return FileBatch(union_all(dfs), rejected)

    def watch(self, max_bytes: int = MAX_BATCH_BYTES) -> "ArrivingFiles":
        """Stream incoming files. Files must be renamed into place to avoid partial reads."""
        reader = self.folder.spark.readStream.format("binaryFile").option(
            "maxFileAge", "36500d"
        )
        files_df = reader.schema(_BINARY_FILE_SCHEMA).load(
            self.folder / self.name("????-??-??")
        )
        return ArrivingFiles(
            self, files_df.select(self._date_in("path"), "length"), max_bytes
        )

    def write(self, rows: DataFrame) -> list[date]:
        """Write one file per ``file_date`` and return the dates. The files must not exist yet."""
        return [day for batch_dates in self.deliver(rows) for day in batch_dates]

    def deliver(self, rows: DataFrame, num_batches: int = 1) -> Iterator[list[date]]:
        """Stage all files in one pass, then publish one batch per iteration, oldest first."""
        output_df = rows.select("file_date", *schema_of(self.columns).names)
        with create_staging_folder(self.folder) as staging:
            output_df.write.options(**_CSV_OPTIONS).partitionBy("file_date").csv(
                staging / "files"
            )
            partitions = (name.partition("=") for name in staging.names("files"))
            dates = [
                date.fromisoformat(day)
                for column, _, day in partitions
                if column == "file_date"
            ]
            for batch_dates in batched(dates, math.ceil(len(dates) / num_batches) or 1):
                for day in batch_dates:
                    self.folder.rename(
                        f"{staging.name}/files/file_date={day}", self.name(day)
                    )
                yield list(batch_dates)

    @property
    def _pattern(self) -> str:
        return rf"{self.prefix}_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.csv"

    def _paths(self, dates: Iterable[date]) -> list[str]:
        return [self.folder / self.name(day) for day in dates]

    def _date_in(self, path: str) -> Column:
        after_prefix = f"substring_index({path}, '/{self.prefix}_', -1)"
        return F.expr(f"date(left({after_prefix}, 10)) AS file_date")

    def _look_through(self, dates: list[date]) -> dict[date, tuple[bool, bool]]:
        """Pre-scan files and return ``(header_valid, multiline)`` by date, skipping empty files."""
        if not dates:
            return {}
        header_pattern = ",".join(
            f'(?:{name}|"{name}")' for name in schema_of(self.columns).names
        )
        is_header_candidate = F.expr(
            "_metadata.file_block_start = 0 AND trim(value) != ''"
        )
        lines_df = self.folder.spark.read.text(self._paths(dates)).select(
            "_metadata.file_path",
            F.when(is_header_candidate, F.monotonically_increasing_id()).alias("place"),
            (
                is_header_candidate
                & F.col("value").rlike(rf"^\uFEFF?(?i:{header_pattern})\z")
            ).alias("is_header"),
            _is_partial_record().alias("multiline"),
        )
        part_checks_df = lines_df.groupBy("file_path").agg(
            F.expr("min(place) <=> min(IF(is_header, place, NULL)) AS conforms"),
            F.expr("bool_or(multiline) AS multiline"),
        )
        grouped_by_date = part_checks_df.groupBy(self._date_in("file_path"))
        file_checks = grouped_by_date.agg(
            F.bool_and("conforms"), F.bool_or("multiline")
        ).collect()
        return {
            day: (header_valid, multiline)
            for day, header_valid, multiline in sorted(file_checks)
        }


@dataclass(frozen=True)
class ArrivingFiles:
    """A ``stream`` of incoming file dates and sizes, used to read the files in batches."""

    files: DatedFiles
    stream: DataFrame
    max_bytes: int

    def instalments(
        self, batch_df: DataFrame, after: date = date.min
    ) -> Iterator[list[date]]:
        """Yield a micro-batch's file dates later than ``after`` in chunks, oldest first.

        Each chunk totals at most ``max_bytes``, unless it is a single oversized file.
        """
        dates, chunk_bytes = [], 0
        for day, file_bytes in sorted(
            batch_df.groupBy("file_date").sum("length").collect()
        ):
            if dates and chunk_bytes + file_bytes > self.max_bytes:
                yield dates
                dates, chunk_bytes = [], 0
            if day > after:
                dates = [*dates, day]
                chunk_bytes = chunk_bytes + file_bytes
        if dates:
            yield dates


FEED_SCHEMA = """
    transaction_id string, bank_id string, customer_id string, transaction_type string,
    amount string, transaction_date string, created_at string"""

ROLLUP_SCHEMA = """
    bank_id string, transaction_date date, total_volume decimal(25,2), transaction_count bigint,
    avg_transaction_value decimal(15,2), std_transaction_value decimal(15,2),
    unique_customers bigint, transaction_type_breakdown string, data_quality_score decimal(5,2)"""


def get_landing_folder(spark: SparkSession, path: str) -> DatedFiles:
    """Return the landing folder for the banks' daily ``transactions_<date>.csv`` files."""
    return DatedFiles(Folder(spark, path), "transactions", FEED_SCHEMA)


def get_export_folder(spark: SparkSession, path: str) -> DatedFiles:
    """Return the folder of per-file rollups, ``daily_aggregates_<date>.csv``, used downstream."""
    schema_ddl = f"{ROLLUP_SCHEMA}, processed_at timestamp"
    return DatedFiles(Folder(spark, path), "daily_aggregates", schema_ddl)
