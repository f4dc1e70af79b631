"""SentencePiece BPE encoding with BPE-dropout (Provilkov et al., 2020), and decoding.

Each text is split into characters, and a priority queue holds every adjacent pair that forms a
vocabulary piece. The highest-scoring candidate (leftmost on ties) is popped and merged, unless it
is dropped based on a hash of the seed, document key, position and piece id. A given seed therefore
yields the same ids regardless of partitioning or task retries, while another seed samples another
segmentation. Without dropout, the ids match SentencePiece's. No shuffle is required.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import lit, make_valid_utf8, xxhash64

from care_trends.llm.arrays import (
    code_points,
    mix,
    mix_scalar,
    lengths_to_offsets,
    sliced_udf,
    utf8_bytes,
)

DROPOUT = 0.1

# SentencePiece's marker for a space.
_SPACE_MARK = "\u2581"

# Runs up to these lengths are bucketed for vectorised merging; longer runs use a heap.
_BUCKET_WIDTHS = (1, 4, 8, 16, 64)
_NO_CANDIDATE = np.iinfo(np.int32).max
_SLICE_BYTES = 512 * 1024


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary stored as tables for vectorised character and pair lookups.

    ``merged`` is aligned with ``pairs``, plus a trailing -1 for pairs that have no merge. ``joins``
    is indexed by ``classes`` and indicates whether two characters are adjacent in any piece.
    """

    surfaces: pa.Array
    ranks: np.ndarray
    of_character: np.ndarray
    of_byte: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    classes: np.ndarray
    joins: np.ndarray
    prefix: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model with byte fallback. The file is only needed on the driver.

        Text normalisation is not applied, because decoding could not reverse it.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_to_id = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_to_id)):
            raise ValueError(
                f"{path} has no byte fallback, so it can't encode every text"
            )
        all_ids = range(model.vocab_size())
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_to_id)
        }
        char_to_id = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        char_lookup = np.full(max(char_to_id) + 2, -1, np.int32)
        char_lookup[list(char_to_id)] = list(char_to_id.values())
        merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        _, ranks = np.unique(
            [-model.get_score(i) for i in all_ids], return_inverse=True
        )
        return cls(
            pa.array([id_to_bytes.get(piece_id, b"") for piece_id in all_ids]),
            ranks.astype(np.int32),
            char_lookup,
            np.array(byte_to_id, np.int32),
            pd.Index(list(merges)),
            np.array([*merges.values(), -1], np.int32),
            *_build_adjacency_table(vocab, len(all_ids)),
            prefix=" " if model.normalize("a").startswith(_SPACE_MARK) else "",
        )

    def encode(
        self,
        text: Column | str,
        key: Column | str,
        dropout: float = DROPOUT,
        seed: int = 0,
    ) -> Column:
        """Encode text as piece ids. Null text yields null, and empty text an empty array.

        Rows with the same text and ``key`` (which may be null) get the same ids. Characters outside
        the vocabulary, such as a literal U+2581, fall back to byte pieces.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must be from 0 to 1")
        encode_udf = sliced_udf(
            partial(self._encode, dropout), "array<int>", _SLICE_BYTES
        )
        return encode_udf(make_valid_utf8(text), xxhash64(lit(seed).cast("long"), key))

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to text. Return null for null input or any out-of-vocabulary id.

        Control ids are skipped, and byte pieces that form invalid UTF-8 become U+FFFD.
        """
        return make_valid_utf8(sliced_udf(self._decode, "binary")(ids).cast("string"))

    @cached_property
    def ranked_merges(self) -> dict[int, tuple[int, int]]:
        """Mapping from each pair to its rank and merged piece id, for scalar lookups."""
        merges = zip(self.ranks[self.merged].tolist(), self.merged.tolist())
        return dict(zip(self.pairs.tolist(), merges))

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merged[self.pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def _encode(self, dropout: float, texts: pa.Array, keys: pa.Array) -> pa.Array:
        symbols, offsets = self._spell(
            [self.prefix + t if t else "" for t in texts.to_pylist()]
        )
        salts = np.repeat(keys.to_numpy() - offsets[:-1], np.diff(offsets))
        classes = self.classes[symbols]
        is_run_start = np.ones(len(symbols) + 1, bool)
        is_run_start[1:-1] = ~self.joins[classes[:-1], classes[1:]]
        is_run_start[offsets] = True
        _MergeQueues(
            self, dropout, symbols, salts + np.arange(len(symbols)), is_run_start
        ).process()
        is_piece = symbols >= 0
        piece_offsets = lengths_to_offsets(is_piece)[offsets]
        return pa.ListArray.from_arrays(
            piece_offsets, symbols[is_piece], mask=texts.is_null()
        )

    def _spell(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return character-level piece ids, with byte fallback, and the offset of each text."""
        data, offsets = utf8_bytes(pa.array(texts))
        is_lead_byte = (data & 0xC0) != 0x80
        char_ids = self.of_character.take(code_points("".join(texts)), mode="clip")
        symbols = char_ids[np.cumsum(is_lead_byte) - 1]
        is_unknown = symbols < 0
        symbols[is_unknown] = self.of_byte[data[is_unknown]]
        keep_mask = is_lead_byte | is_unknown
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self.surfaces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.surfaces)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        pieces = pa.ListArray.from_arrays(offsets, surfaces, mask=id_lists.is_null())
        texts = pc.binary_join(pieces, b"")
        without_prefix = pc.binary_replace_slice(texts, 0, len(self.prefix), "")
        return pc.if_else(pc.starts_with(texts, self.prefix), without_prefix, texts)


class _MergeQueues:
    """Applies BPE merges to ``symbols`` in place, replacing each merged right symbol with -1.

    No piece can span a run boundary, so each run has an independent priority queue.
    """

    def __init__(
        self,
        model: PieceModel,
        dropout: float,
        symbols: np.ndarray,
        salts: np.ndarray,
        is_run_start: np.ndarray,
    ):
        self.model = model
        self.symbols = symbols
        self.starts_run = is_run_start
        self.salts = mix(salts).view(np.int64)
        self.threshold = round(dropout * 2**32)

    def process(self) -> None:
        run_offsets = np.flatnonzero(self.starts_run)
        starts = run_offsets[:-1]
        lengths = np.diff(run_offsets)
        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._process_side_by_side(starts[in_bucket], lengths[in_bucket], width)
        for run in np.flatnonzero(lengths > _BUCKET_WIDTHS[-1]):
            self._process_with_heap(slice(run_offsets[run], run_offsets[run + 1]))

    def _process_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge a bucket of runs, popping the best candidate of every queue (column) each round."""
        symbols = self.symbols
        next_idx = np.arange(1, len(symbols) + 1)
        prev_idx = np.arange(-1, len(symbols))
        queues = np.full((width, len(starts)), _NO_CANDIDATE, np.int32)
        piece_ids = np.empty_like(symbols)

        def push_candidates(runs: np.ndarray, left: np.ndarray) -> None:
            piece_ids[left] = merged = self.model.merge_of(
                symbols[left], symbols[next_idx[left]]
            )
            position = left - starts[runs]
            priority = self.model.ranks[merged] * width + position
            queues[position, runs] = np.where(merged < 0, _NO_CANDIDATE, priority)

        runs = np.repeat(np.arange(len(starts)), lengths - 1)
        push_candidates(
            runs,
            (starts - lengths_to_offsets(lengths - 1)[:-1])[runs]
            + np.arange(len(runs)),
        )
        while len(
            runs := np.flatnonzero((best := queues.min(axis=0)) != _NO_CANDIDATE)
        ):
            position = best[runs] & (width - 1)
            queues[position, runs] = _NO_CANDIDATE
            left = starts[runs] + position
            accepted = np.flatnonzero(
                mix(self.salts[left] + piece_ids[left]) >> 32 >= self.threshold
            )
            runs, left = runs[accepted], left[accepted]
            right = next_idx[left]
            end = next_idx[right]
            queues[right - starts[runs], runs] = _NO_CANDIDATE
            symbols[left], symbols[right] = piece_ids[left], -1
            next_idx[left], prev_idx[end] = end, left
            with_prev, with_next = (
                np.flatnonzero(~self.starts_run[idx]) for idx in (left, end)
            )
            changed = np.concatenate([prev_idx[left[with_prev]], left[with_next]])
            push_candidates(runs[np.concatenate([with_prev, with_next])], changed)

    def _process_with_heap(self, run: slice) -> None:
        """Merge one run using a heap. Entries store their end index so stale ones are detected."""
        symbols = self.symbols[run].tolist()
        salts = self.salts[run].tolist()
        next_idx = list(range(1, len(symbols) + 1))
        prev_idx = list(range(-1, len(symbols)))
        heap, merges = [], self.model.ranked_merges

        def push_candidate(left: int) -> None:
            if left >= 0 and (right := next_idx[left]) < len(symbols):
                rank, piece_id = merges.get(
                    symbols[left] << 32 | symbols[right], (None, None)
                )
                if (
                    piece_id is not None
                    and mix_scalar(salts[left] + piece_id) >> 32 >= self.threshold
                ):
                    heapq.heappush(heap, (rank, left, next_idx[right], piece_id))

        for left in range(len(symbols)):
            push_candidate(left)
        while heap:
            _, left, end, piece_id = heapq.heappop(heap)
            right = next_idx[left]
            if symbols[left] >= 0 and right < end and next_idx[right] == end:
                symbols[left], symbols[right] = piece_id, -1
                next_idx[left], prev_idx[end] = end, left
                push_candidate(prev_idx[left])
                push_candidate(left)
        self.symbols[run] = symbols


def _build_adjacency_table(
    vocab: dict[str, int], vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class of each id and the adjacency matrix of those classes.

    Characters that occur in no multi-character piece share class 0, which never merges.
    """
    bigrams = {pair for piece in vocab for pair in pairwise(piece)}
    id_pairs = np.array(
        [(vocab[a], vocab[b]) for a, b in bigrams if a in vocab and b in vocab]
    )
    char_ids = np.unique(id_pairs)
    classes = np.zeros(vocab_size, np.int32)
    classes[char_ids] = np.arange(1, len(char_ids) + 1)
    adjacency = np.zeros((len(char_ids) + 1, len(char_ids) + 1), bool)
    adjacency[classes[id_pairs[:, 0]], classes[id_pairs[:, 1]]] = True
    return classes, adjacency
