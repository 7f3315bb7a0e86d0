"""Column expressions shared by all corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROW_KEY_BYTES = 17
_SIGN_BIT = -(2**63)


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def id_and_text(id_column: str, text_column: str) -> list[Column]:
    """Return the ``doc_id`` and ``text`` input columns used by most operators."""
    return [
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    ]


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace only. Null text counts as 0."""
    return F.regexp_count(sanitize_text(text), F.lit(r"\S+")).cast("long")


def to_big_endian(number: Column, width: int) -> Column:
    """Encode an unsigned integer as ``width`` big-endian bytes, preserving sort order."""
    return F.unhex(F.lpad(F.hex(number), 2 * width, "0"))


def read_uint32(key: Column, offset: int) -> Column:
    """Read a big-endian unsigned 32-bit integer from ``key`` at a 0-based byte offset."""
    return F.conv(F.hex(F.substring(key, offset + 1, 4)), 16, 10).cast("long")


def row_key(doc_id: Column, text: Column) -> Column:
    """Build a binary row key that sorts by id, nulls last.

    A hash of the text distinguishes rows with duplicate or null ids.
    """
    unsigned = F.coalesce(doc_id.cast("long"), F.lit(0)).bitwiseXOR(_SIGN_BIT)
    return F.concat(
        to_big_endian(doc_id.isNull().cast("int"), 1),
        to_big_endian(unsigned, 8),
        to_big_endian(F.xxhash64(text), 8),
    )


def key_and_text(id_column: str, text_column: str) -> list[Column]:
    """Return the ``key`` and ``text`` input columns used for deduplication."""
    key = row_key(F.col(id_column), F.col(text_column))
    return [key.alias("key"), sanitize_text(text_column).alias("text")]


def extract_doc_id(key: Column) -> Column:
    """Decode the document id from a row key."""
    unsigned = F.shiftleft(read_uint32(key, 1), 32).bitwiseOR(read_uint32(key, 5))
    return F.when(
        F.substring(key, 1, 1) == F.lit(b"\0"), unsigned.bitwiseXOR(_SIGN_BIT)
    )
