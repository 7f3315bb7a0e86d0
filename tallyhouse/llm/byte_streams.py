"""Stream raw file bytes to tasks from any file system that Spark can read.

The ``binaryFile`` source loads a whole file into one cell. The text source streams, and with
Hadoop's pass-through codec it neither decompresses a file nor splits it between tasks.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Batches, flatten_binary_array

# Split on the first byte of a byte order mark (BOM), since the text source strips a leading BOM.
_SEPARATOR = b"\xef"
# Hadoop's shaded client reads this setting under a prefixed key.
_SUFFIX_SETTINGS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)
_SCHEME_AND_HOST = re.compile(r"^[^:/]+:(//[^/]*)?")


class ByteStream:
    """A buffered reader over the first ``size`` bytes of lazily fetched chunks.

    Positions are relative to ``offset``, the number of bytes consumed so far.
    """

    def __init__(self, chunks: Iterable[bytes], size: int) -> None:
        self.offset, self.remaining = 0, size
        self._chunks = iter(chunks)
        self._held = bytearray()

    def peek(self, start: int, end: int) -> bytes:
        """Return the available bytes in ``[start, end)`` without consuming them."""
        end = self._reach(end)
        return bytes(self._held[start:end])

    def match(self, pattern: re.Pattern, lookahead: int) -> bytes | None:
        """Buffer ``lookahead`` bytes and return the match at the current position, or None."""
        self._reach(lookahead)
        result = pattern.match(self._held, 0, self.remaining)
        return result and result[0]

    def take(self, length: int) -> bytes:
        """Consume and return up to ``length`` bytes."""
        data = self.peek(0, length)
        del self._held[: len(data)]
        self.offset, self.remaining = self.offset + len(data), self.remaining - len(
            data
        )
        return data

    def _reach(self, end: int) -> int:
        end = min(end, self.remaining)
        while len(self._held) < end:
            chunk = next(self._chunks, None)
            if chunk is None:
                raise EOFError("a file has become shorter since it was listed")
            self._held += chunk
        return end


def read_file_chunks(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Recursively read files ending in ``suffix`` as ordered ``path``, ``size``, ``piece`` rows.

    Each ``piece`` is a chunk ending at the byte 0xEF, so chunks of compressed data average about
    256 bytes. Only a file without that byte, such as plain ASCII, is read as a single chunk.
    """
    options = {
        "pathGlobFilter": f"*{suffix}",
        "recursiveFileLookup": "true",
        "encoding": "ISO-8859-1",
        "lineSep": _SEPARATOR.decode("latin-1"),
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        **dict.fromkeys(_SUFFIX_SETTINGS, suffix),
    }
    lines_df = spark.read.format("text").options(**options).load(folder)
    return lines_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.concat(F.col("value").cast("binary"), F.lit(_SEPARATOR)).alias("piece"),
    )


def iter_file_streams(batches: Batches, root: str) -> Iterator[tuple[str, ByteStream]]:
    """Yield each file's path relative to ``root`` and its stream, from an unshuffled partition."""
    prefix = _SCHEME_AND_HOST.sub("", root).rstrip("/") + "/"
    for (path, size), chunks in groupby(_chunks(batches), key=lambda chunk: chunk[:2]):
        relative_path = unquote(_SCHEME_AND_HOST.sub("", path)).removeprefix(prefix)
        yield relative_path, ByteStream((data for _, _, data in chunks), size)


def _chunks(batches: Batches) -> Iterator[tuple[str, int, bytes]]:
    for batch in batches:
        path_runs, (data, offsets) = pc.run_end_encode(
            batch["path"]
        ), flatten_binary_array(batch["piece"])
        ends = path_runs.run_ends.to_pylist()
        for path, start, end in zip(path_runs.values.to_pylist(), [0, *ends], ends):
            yield path, batch["size"][start].as_py(), data[
                offsets[start] : offsets[end]
            ].tobytes()
