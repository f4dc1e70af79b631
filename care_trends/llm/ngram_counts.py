"""Count every word n-gram in a corpus and return to each block the totals for its n-grams.

A block is a few megabytes of documents. It requests the totals of its distinct n-grams, keyed by
64-bit hash, and contributes its local counts in the same request. No single machine ever holds the
full vocabulary or model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from care_trends.llm.arrays import Words, combine, slice_batches
from care_trends.llm.frames import LARGE_ROW_WRITE_OPTIONS, stored, sanitise_text
from care_trends.llm.key_totals import (
    REQUEST_SCHEMA,
    Routing,
    aggregate_key_counts,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)

# End-of-document token, which also serves as the start token of the next document.
END = 0

BLOCK_BYTES = 5 * 1024 * 1024

_BLOCK_SCHEMA = """doc_ids array<long>, trains array<boolean>, n_tokens long, n_training long,
    tokens binary, hashes binary"""


@dataclass(frozen=True)
class BlockNgrams:
    """A block's n-grams of one order. The one ending at ``ends[i]`` has hash ``hashes[ids[i]]``."""

    hashes: np.ndarray
    ends: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class Block:
    """Documents as one token stream: a leading ``END``, then each document's words and an ``END``.

    Each token is an index into the sorted ``hashes`` array.
    """

    tokens: np.ndarray
    hashes: np.ndarray
    trains: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Block":
        tokens = unpack(row["tokens"]).astype(np.int32)
        return cls(tokens, unpack_sorted(row["hashes"]), np.array(row["trains"]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self.tokens == END))

    def grams(self, order: int) -> BlockNgrams:
        """Return the n-grams within documents; only the first and last token may be ``END``."""
        if order == 1:
            return BlockNgrams(self.hashes, np.arange(len(self.tokens)), self.tokens)
        ends = np.arange(order - 1, len(self.tokens))
        for lag in range(1, order - 1):
            ends = ends[self.tokens[ends - lag] != END]
        word_hashes = (self.hashes[self.tokens[ends - lag]] for lag in range(order))
        hashes, ids = np.unique(reduce(combine, word_hashes), return_inverse=True)
        return BlockNgrams(hashes, ends, ids)


def build_token_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenise documents into ASCII-lowercased words and materialise them as numbered blocks."""
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(is_training, lit(False)).alias("trains"),
        sanitise_text().alias("text"),
    )
    blocks = texts.mapInArrow(partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA)
    return stored(
        blocks.withColumn("block", monotonically_increasing_id()),
        **LARGE_ROW_WRITE_OPTIONS
    )


def count_corpus_ngrams(blocks: DataFrame, order: int, routing: Routing) -> DataFrame:
    """Count each block's n-grams of the given order across the training documents of all blocks.

    Responses identify their block by ``sender``, and the totals align with ``BlockNgrams.hashes``.
    """
    requests = blocks.mapInArrow(
        partial(_build_count_requests, order, routing), REQUEST_SCHEMA
    )
    responses = stored(
        aggregate_key_counts(requests, routing), **LARGE_ROW_WRITE_OPTIONS
    )
    return responses.withColumn("order", lit(order))


def _encode_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size):
        words = Words.of(pc.ascii_lower(batch["text"]))
        # Hash 0 is reserved for the end token so that it sorts first.
        hashes_with_end = np.append(np.maximum(words.distinct_hashes, 1), np.uint64(0))
        hashes, token_ids = np.unique(hashes_with_end, return_inverse=True)
        is_training = batch["trains"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "trains": pa.ListArray.from_arrays([0, len(batch)], batch["trains"]),
                "n_tokens": [(words.lengths + 1).sum()],
                "n_training": [(words.lengths + 1)[is_training].sum()],
                "tokens": [pack(np.insert(token_ids[words.ids], words.offsets, END))],
                "hashes": [pack_sorted(hashes)],
            }
        )


def _build_count_requests(
    order: int, routing: Routing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        block = Block.of(row)
        ngrams = block.grams(order)
        is_training = np.append(False, np.repeat(block.trains, block.lengths))
        counts = np.bincount(
            ngrams.ids[is_training[ngrams.ends]], minlength=len(ngrams.hashes)
        )
        yield from routing.requests(row["block"], ngrams.hashes, counts).to_batches()
