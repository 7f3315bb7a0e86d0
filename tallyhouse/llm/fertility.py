"""Quality filters based on fertility metrics from public tokenizers.

Prose in a given language tokenizes consistently: a stable number of characters per token, little
byte fallback and high token entropy. Gibberish, markup, mojibake and keyword lists do not. A text
is rejected if a metric falls outside the tolerance band for its language and script. The bands are
fitted on the whole corpus, and fixed per-script limits catch groups that are entirely low quality.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import (
    Batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from tallyhouse.llm.columns import WHITE_SPACE, id_and_text, row_key
from tallyhouse.llm.tables import materialize
from tallyhouse.llm.vocabularies import ByteLevelEncoder, broadcast_vocabulary
from tallyhouse.operators.lookup import Lookup

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
ENTROPY_WINDOW_TOKENS = 64

# The Unicode blocks of each script's letters, as inclusive code point ranges.
SCRIPT_BLOCKS = {
    "None": [],
    "Other": [],
    "Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Indic": [(0x900, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Han or Kana": [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x2FFFF)],
}
# Minimum characters per piece, maximum byte fallback share and minimum entropy. Other scripts have
# no fixed limits, because the default vocabularies fall back to bytes even for their good prose.
SCRIPT_LIMITS = {
    "None": (1.3, 0.35, 0.6),
    "Latin": (1.3, 0.35, 0.6),
    "Greek": (0.7, 0.5, 0.5),
    "Cyrillic": (1.3, 0.35, 0.6),
}

_GROUP_COLUMNS = ("lang", "script")
_QUARTILE_Z_SCORE = 0.6745


@dataclass(frozen=True)
class ToleranceBand:
    """A metric's minimum tolerance around its group median, and which bounds are enforced."""

    measure: str
    leeway: float
    rejects_low: bool = True
    rejects_high: bool = True


@dataclass(frozen=True)
class FertilityRules:
    """Vocabularies and thresholds for the fertility filters.

    A band extends ``deviations`` robust standard deviations from the median, or its ``leeway`` if
    that is larger. It widens for short texts and small groups, whose statistics are noisier.
    """

    piece_vocabulary: str = "piece_bpe_32k.model"
    byte_vocabulary: str = "byte_bpe_multi_50k.tiktoken"
    min_words: int = 20
    max_repeat_percent: int = 30
    deviations: float = 4.5
    noisy_tokens: int = 256
    bands: tuple[ToleranceBand, ...] = (
        ToleranceBand("chars_per_piece", 0.5),
        ToleranceBand("chars_per_token", 0.5),
        ToleranceBand("byte_fallback_share", 0.1, rejects_low=False),
        ToleranceBand("token_entropy", 0.03, rejects_high=False),
    )
    script_limits: dict[str, tuple[float, float, float]] = field(
        default_factory=SCRIPT_LIMITS.copy
    )


def evaluate_documents(
    documents: DataFrame,
    rules: FertilityRules = FertilityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str | None = "lang",
) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and rejection ``reasons``.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier one) and ``n_repeat_words`` (words in 8-grams repeated within the text).
    A text with too few words or too much repetition is ``base_failed`` and not used to fit bands.

    Metrics: ``chars_per_piece`` and ``byte_fallback_share`` (excluding whitespace) use the
    SentencePiece vocabulary, and ``chars_per_token`` uses the byte-level one. ``token_entropy``
    uses both: it is the mean normalized entropy of 64-token windows, regardless of text length.

    A null or empty text gets zeros and is rejected. A null language is treated as its own language.
    Every row is evaluated and returned, even if its id is null or duplicated, but duplicates count
    only once when fitting bands. Other columns are ignored, and an empty input returns no rows.
    """
    texts_df = documents.select(
        _evaluation_row_key(id_column, text_column, language_column).alias("row_key"),
        _language_expr(language_column).alias("lang"),
        *id_and_text(id_column, text_column),
    )
    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics_df = materialize(_compute_metrics(texts_df, rules)).withColumn(
        "base_failed", is_too_short | is_repetitive
    )
    keyed_df = metrics_df.withColumn("group", F.struct(*_GROUP_COLUMNS))
    band_lookup = Lookup(
        _fit_bands(keyed_df.filter("NOT base_failed"), rules), ["group"], "texts"
    )
    reject_conditions = {
        "few_words": is_too_short,
        "repeated_words": is_repetitive,
        **_outlier_conditions(rules),
    }
    reasons = F.array_compact(
        F.array(
            *(
                F.when(condition, reason)
                for reason, condition in reject_conditions.items()
            )
        )
    )
    return band_lookup.attach(keyed_df).select(
        *metrics_df.columns,
        (F.size(reasons) == 0).alias("kept"),
        reasons.alias("reasons"),
    )


def filter_accepted_documents(
    documents: DataFrame,
    rules: FertilityRules = FertilityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str | None = "lang",
) -> DataFrame:
    """Return the rows accepted by :func:`evaluate_documents`, with all their original columns."""
    column_args = {
        "id_column": id_column,
        "text_column": text_column,
        "language_column": language_column,
    }
    rejected_df = evaluate_documents(documents, rules, **column_args).filter("NOT kept")
    keyed_df = documents.select(
        _evaluation_row_key(**column_args).alias("row_key"), F.struct("*").alias("row")
    )
    joined_df = Lookup(
        rejected_df.groupBy("row_key").count(), ["row_key"], "count"
    ).attach(keyed_df)
    return joined_df.filter(F.isnull("count")).select("row.*")


def window_entropy(
    token_ids: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return each row's mean entropy (0 to 1) over the fewest evenly spaced windows covering it."""
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-lengths // width))
    row_idx = offsets_to_row_indices(window_offsets)
    positions = np.arange(width, dtype=np.int32)
    sizes = np.minimum(lengths, width)[row_idx]
    window_idx = np.arange(len(row_idx)) - window_offsets[row_idx]
    n_gaps = np.maximum(np.diff(window_offsets) - 1, 1)[row_idx]
    starts = offsets[row_idx] + window_idx * (lengths[row_idx] - sizes) // n_gaps
    # Pad short rows with distinct negative ids, which contribute nothing to the sum below.
    windows = np.where(
        positions < sizes[:, None],
        token_ids.take(starts[:, None] + positions, mode="clip"),
        ~positions,
    )
    windows.sort(axis=1)
    is_run_start = np.ones(windows.shape, bool)
    is_run_start[:, 1:] = windows[:, 1:] != windows[:, :-1]
    counts = np.diff(np.flatnonzero(is_run_start), append=windows.size)
    count_log_sums = row_sums(
        counts * np.log2(counts), lengths_to_offsets(is_run_start.sum(axis=1))
    )
    normalized_entropy = np.where(
        sizes > 1, 1 - count_log_sums / np.maximum(sizes * np.log2(sizes), 1), 0
    )
    return row_sums(normalized_entropy, window_offsets) / np.maximum(
        np.diff(window_offsets), 1
    )


def _language_expr(language_column: str | None) -> Column:
    return (F.col(language_column) if language_column else F.lit(None)).cast("string")


def _evaluation_row_key(
    id_column: str, text_column: str, language_column: str | None
) -> Column:
    return row_key(
        F.col(id_column), F.struct(F.col(text_column), _language_expr(language_column))
    )


def _compute_metrics(texts_df: DataFrame, rules: FertilityRules) -> DataFrame:
    piece_vocab_broadcast = broadcast_vocabulary(
        texts_df.sparkSession, rules.piece_vocabulary
    )
    byte_vocab_broadcast = broadcast_vocabulary(
        texts_df.sparkSession, rules.byte_vocabulary
    )

    def profile_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        profiler = _TokenizerProfiler(
            piece_vocab_broadcast.value, byte_vocab_broadcast.value
        )
        for batch in arrays.split_batches_by_text_size(batches, 4 << 20):
            (token_ids, offsets), start_row = profiler.encoder.encode(batch["text"]), 0
            for chunk in arrays.split_batches_by_text_size([batch], 1 << 19):
                yield pa.record_batch(
                    {name: chunk[name] for name in ("row_key", "doc_id", "lang")}
                    | _word_counts(chunk["text"])
                    | profiler.measure(
                        chunk["text"],
                        token_ids,
                        offsets[start_row : start_row + len(chunk) + 1],
                    )
                )
                start_row += len(chunk)

    return texts_df.mapInArrow(
        profile_batches,
        "row_key binary, doc_id long, lang string, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, script string, n_pieces long, "
        "chars_per_piece double, byte_fallback_share double, token_entropy double, "
        "chars_per_token double",
    )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, word_offsets = arrays.split_words(texts)
    codes = pc.dictionary_encode(words).indices.to_numpy()
    data, byte_offsets = arrays.flatten_binary_array(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    is_repeated = arrays.in_repeated_window(codes, word_offsets, REPEAT_WINDOW_WORDS)
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": row_sums(pc.utf8_length(words).to_numpy(), word_offsets),
        "n_symbols": row_sums(is_symbol[data], byte_offsets),
        "n_dup_lines": np.array(
            [_repeated_line_count(text) for text in texts.to_pylist()]
        ),
        "n_repeat_words": row_sums(is_repeated, word_offsets),
    }


def _repeated_line_count(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


class _TokenizerProfiler:
    """Both tokenizers and a code point to script lookup table, loaded once per task."""

    def __init__(self, piece_vocab: bytes, byte_vocab: bytes) -> None:
        self.encoder = ByteLevelEncoder(byte_vocab)
        self._pieces = SentencePieceProcessor(model_proto=piece_vocab)
        self._is_fallback = np.array(
            self._pieces.is_byte(list(range(len(self._pieces))))
        )
        whitespace_pieces = [f"<0x{ord(char):02X}>" for char in WHITE_SPACE]
        self._is_fallback[self._pieces.piece_to_id(whitespace_pieces)] = False
        self._scripts = np.zeros(0x110000, np.uint8)
        self._scripts[:0x80] = len(
            SCRIPT_BLOCKS
        )  # Script detection ignores non-letter ASCII
        for script_idx, blocks in enumerate(SCRIPT_BLOCKS.values()):
            for first, last in blocks:
                self._scripts[first : last + 1] = script_idx

    def measure(
        self, texts: pa.Array, token_ids: np.ndarray, token_offsets: np.ndarray
    ) -> dict:
        """Return each text's dominant script and metrics, using precomputed byte-level tokens."""
        text_list = texts.to_pylist()
        n_chars = pc.utf8_length(texts).to_numpy()
        encoded = self._pieces.encode(text_list, num_threads=1)
        piece_offsets = lengths_to_offsets([len(ids) for ids in encoded])
        piece_ids = np.fromiter(
            chain.from_iterable(encoded), np.int32, piece_offsets[-1]
        )
        n_pieces = np.maximum(np.diff(piece_offsets), 1)
        encodings = (
            (piece_ids, piece_offsets),
            (token_ids.view(np.int32), token_offsets),
        )
        return {
            "script": [self._main_script(text) for text in text_list],
            "n_pieces": np.diff(piece_offsets),
            "chars_per_piece": n_chars / n_pieces,
            "byte_fallback_share": row_sums(self._is_fallback[piece_ids], piece_offsets)
            / n_pieces,
            "token_entropy": sum(
                window_entropy(*encoding, ENTROPY_WINDOW_TOKENS)
                for encoding in encodings
            )
            / 2,
            "chars_per_token": n_chars / np.maximum(np.diff(token_offsets), 1),
        }

    def _main_script(self, text: str) -> str:
        scripts = self._scripts.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        counts = np.bincount(scripts, minlength=len(SCRIPT_BLOCKS) + 1)
        return list(SCRIPT_BLOCKS)[counts[:-1].argmax()]


def _fit_bands(metrics_df: DataFrame, rules: FertilityRules) -> DataFrame:
    """Compute per-group quartiles. Metrics are rounded to keep the aggregation state small."""
    metric_names = [band.measure for band in rules.bands]
    quartiles = (
        F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
        for name in metric_names
    )
    distinct_df = metrics_df.select("group", "n_pieces", *metric_names).distinct()
    return distinct_df.groupBy("group").agg(F.count("*").alias("texts"), *quartiles)


def _outlier_conditions(rules: FertilityRules) -> dict[str, Column]:
    """Return the tolerance band and fixed limit conditions, keyed by rejection reason."""
    noise_factor = F.sqrt(
        1 + rules.noisy_tokens / F.greatest("n_pieces", F.lit(1)) + 9 / F.col("texts")
    )
    conditions = {}
    for band in rules.bands:
        q1, median, q3 = (F.col(f"{band.measure}_quartiles")[i] for i in range(3))
        # Outliers skew to one side, so estimate the spread from the quartile nearer the median.
        robust_std = F.least(median - q1, q3 - median) / _QUARTILE_Z_SCORE
        tolerance = (
            F.greatest(rules.deviations * robust_std, F.lit(band.leeway)) * noise_factor
        )
        if band.rejects_low:
            conditions[f"low_{band.measure}"] = F.col(band.measure) < median - tolerance
        if band.rejects_high:
            conditions[f"high_{band.measure}"] = (
                F.col(band.measure) > median + tolerance
            )
    limit_predicates = (
        f"""script = '{script}' AND (chars_per_piece < {min_chars_per_piece}
            OR byte_fallback_share > {max_fallback} OR token_entropy < {min_entropy})"""
        for script, (
            min_chars_per_piece,
            max_fallback,
            min_entropy,
        ) in rules.script_limits.items()
    )
    return conditions | {
        "script_limit": F.expr(" OR ".join(limit_predicates) or "false")
    }
