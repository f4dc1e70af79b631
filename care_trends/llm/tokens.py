"""Tokenize documents with a byte-level BPE tokenizer and split long documents into pieces.

Byte-level BPE never merges across a word boundary. Texts are therefore split into words with NumPy,
and the tokenizer is only called for words that are missing from the task's cache.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from care_trends.llm.arrays import (
    WORD_SLICE_BYTES,
    lengths_to_offsets,
    slice_batches,
    utf8_bytes,
)
from care_trends.llm.frames import sanitise_text

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 400_000
_WORDS_PER_LINE = 128
_LINES_PER_CALL = 8

# Mask of bytes that cannot start a whitespace character. Excludes ASCII up to and including the
# space, and the UTF-8 lead bytes of other characters that may count as whitespace.
_STARTS_WORD = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``max_tokens``.

    Only documents over the limit are split, and only their first ``piece`` may be short. ``start``
    is the piece's token offset in the document, and ``ids`` holds its ``length`` token ids as
    little-endian uint32 values. A null or empty text yields just ``end_id``. The tokenizer file is
    only needed on the driver.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(json.loads(definition))
    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_batches, definition, max_tokens, end_id), _PIECE_SCHEMA
    )


class _WordTokenizer:
    def __init__(self, definition: str):
        # Each Spark task gets one core, so stop the tokenizer from starting a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # The pre-tokenizer never sees added tokens, so it doesn't split the whitespace before one.
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.starts_word = _STARTS_WORD.copy()
        self.starts_word[[token.content.encode()[0] for token in added_tokens]] = False
        self.known_words = self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        data, offsets = utf8_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets, self.starts_word)
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        n_cached = len(self.known_words)
        words = pa.concat_arrays(
            [self.known_words, _binary_array(data, boundaries)]
        ).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [self.known_ids, self._tokenize(words.dictionary[n_cached:])]
        )
        self.known_words = words.dictionary[:_WORD_CACHE_SIZE]
        self.known_ids = ids_by_word[:_WORD_CACHE_SIZE]
        ids, id_offsets = utf8_bytes(ids_by_word.take(words.indices[n_cached:]))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Words are concatenated into lines only where the pre-tokenizer will split them again.
        """
        data, offsets = utf8_bytes(words)
        is_line_start = ~_precedes_word(np.pad(data, (0, 2)), offsets, self.starts_word)
        is_line_start[1:-1] |= np.diff(offsets)[1:] < 2
        is_line_start[::_WORDS_PER_LINE] = True
        lines = (
            _binary_array(data, offsets[is_line_start]).view(pa.string()).to_pylist()
        )
        encodings = (
            encoding.ids
            for line_batch in batched(lines, _LINES_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                line_batch, add_special_tokens=False
            )
        )
        ids = np.fromiter(chain.from_iterable(encodings), ID_TYPE)
        return _binary_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )


def _validate_byte_level_tokenizer(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    may_span_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or re.search(r"[.,]|[^!-~]", token["content"])
        for token in definition["added_tokens"]
    )
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not splits_words
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or may_span_boundary
    ):
        raise ValueError(
            "the tokenizer must be byte-level, split at words and leave texts as is"
        )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Return byte offsets at which the byte-level pre-tokenizer is guaranteed to split.

    Boundaries fall before the last space or line feed preceding a word, and between a lowercase
    ASCII letter and a full stop or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] <= ord(" "))
    is_boundary[space_idx] = _precedes_word(data, space_idx, starts_word)
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punct_idx] = (data[punct_idx - 1] >= ord("a")) & (
        data[punct_idx - 1] <= ord("z")
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _precedes_word(
    data: np.ndarray, positions: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    current = data[positions]
    return ((current == ord(" ")) | (current == ord("\n"))) & starts_word[
        data[positions + 1]
    ]


def _binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _tokenize_batches(
    definition: str, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = _WordTokenizer(definition)
    for batch in slice_batches(batches, WORD_SLICE_BYTES):
        ids, offsets = tokenizer.encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // max_tokens)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
        end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
        start = np.maximum(end - max_tokens, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": _binary_array(
                    np.insert(ids, offsets[1:], end_id), lengths_to_offsets(end - start)
                ),
            }
        )
