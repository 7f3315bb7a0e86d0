"""Small test corpora and pure Python reference implementations of the operators."""

import os
import random
import re
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from itertools import combinations

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tallyhouse.frames import create_literal_df
from tests.support import get_snapshot_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use internally, added to their inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "row_key",
        "root",
        "size",
        "count",
        "group",
        "block",
        "score",
        "kept",
    ),
    *(
        "line",
        "lines",
        "gone",
        "part",
        "first",
        "ids",
        "copies",
        "nth",
        "label",
        "draw",
        "spans",
    ),
)

_WORD_FRAGMENTS = "th er on an re he in ed nd ha at en es ou or nt ea ti st ly sh ble wh ing tion".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text of random pseudo-words from a seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_WORD_FRAGMENTS, k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  ONE\tone\n\none \n",
    "no\xa0break\N{EM SPACE}em\x85next \xa0 x\x1c y é  é \xa0é",
    "it's  we'll   'd 12,345.6 <|endoftext|> a\0b",
    "İstanbul ÉCOLE Straße 漢字かな 🙂🙂 e\N{COMBINING ACUTE ACCENT}",
    "a b c d e f g h a b c d e f g h i\nsame\nsame\n \n \n#*$%&|<>",
    generate_text(1, 30_000),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def corpus(
    spark, rows: Iterable, partitions: int = 3, add_conflicting_columns: bool = True
):
    """Build a documents DataFrame from texts or from tuples of the leading column values."""
    column_names = ("doc_id", "text", "lang", "source", "n_chars")
    row_tuples = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    df = create_literal_df(
        spark, [dict(zip(column_names, row)) for row in row_tuples], DOCUMENT_SCHEMA
    )
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if add_conflicting_columns
    ]
    return df.repartition(partitions).selectExpr("*", *extra_columns)


def read_snapshot_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_snapshot_path(scale)}/{table_name}.parquet").to_pylist()


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df) -> dict[int, dict]:
    return {row["doc_id"]: row for row in collect_dicts(df)}


@cache
def _load_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_encode(text: str | None):
    """Encode the whole text with a single call to the tokenizer library."""
    return _load_tokenizer().encode(text or "", add_special_tokens=False)


def build_shingles(items, width: int) -> set:
    starts = range(max(len(items) - width + 1, 1 if items else 0))
    return {tuple(items[start : start + width]) for start in starts}


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def cluster_by_brute_force(sets: dict, threshold: str) -> dict:
    min_jaccard = Fraction(threshold)

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        union = len(left) + len(right) - overlap
        return (
            overlap > 0
            and overlap * min_jaccard.denominator >= union * min_jaccard.numerator
        )

    return reference_connected_components(
        sets, (p for p in combinations(sets, 2) if is_similar(*map(sets.get, p)))
    )
