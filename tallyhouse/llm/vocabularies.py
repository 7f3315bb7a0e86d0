"""Load public tokenizer files and encode batches of text with byte-level BPE."""

import base64
import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    flatten_binary_array,
)

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
# The lookahead backtracks, so whitespace is matched in bounded chunks to avoid a stack overflow.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s"
)

_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 2000


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    file = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    return spark.sparkContext.broadcast(file.read_bytes())


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE file: a ``tokenizers`` JSON or a ``tiktoken`` rank list.

    Tokens never cross the space before a word, so a text's token ids are the concatenated ids of its
    words. Each distinct word is therefore encoded only once and stored in a bounded cache.
    """

    def __init__(self, file: bytes) -> None:
        loader = (
            _load_tokenizers_json
            if file.lstrip().startswith(b"{")
            else _load_tiktoken_ranks
        )
        self._encode_words, self.token_bytes = loader(file)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. Special token strings are encoded as plain text."""
        words, text_offsets = _split_before_spaces(texts)
        dict_encoded = pc.dictionary_encode(words)
        # Look up cached words in the batch's dictionary to keep the hash table small.
        matches = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = dict_encoded.dictionary.take(cache_misses)
        ids_by_word = pa.concat_arrays([self._ids, self._ids_of(new_words)])
        if self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                ids_by_word,
            )
        ids, word_offsets = flatten_list_array(
            ids_by_word.take(cache_indices).take(dict_encoded.indices)
        )
        return ids, word_offsets[text_offsets]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        chunk_starts = range(0, len(words), _WORDS_PER_CALL)
        chunks = (
            words.slice(start, _WORDS_PER_CALL).to_numpy(False).tolist()
            for start in chunk_starts
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_words, chunks)), np.uint32
        )
        _, byte_offsets = flatten_binary_array(words)
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), byte_offsets),
        )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space adjacent to a visible ASCII character, as ``SPLIT_PATTERN`` does."""
    data, text_offsets = flatten_binary_array(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *buffers
    ), word_offsets.searchsorted(text_offsets)


def _load_tokenizers_json(file: bytes) -> tuple[Callable, np.ndarray]:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task per core
    tokenizer = Tokenizer.from_buffer(file)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_standard_byte_level = (
        isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    )
    has_added_words = any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        tokenizer.normalizer
        or has_added_words
        or not is_standard_byte_level
        or pre_tokenizer.add_prefix_space
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer that leaves its input unchanged"
        )
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    encode = partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )
    return lambda words: encode([words])[0].ids, token_bytes


def _load_tiktoken_ranks(file: bytes) -> tuple[Callable, np.ndarray]:
    entries = map(bytes.split, file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
    token_bytes[list(ranks.values())] = [len(token) for token in ranks]
    return (
        lambda words: chain.from_iterable(map(encoding.encode_ordinary, words)),
        token_bytes,
    )
