"""Shared executor-side helpers for tokenising, hashing and slicing batches of text."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1024 * 1024

# Larger slices amortise work that is done once per distinct word.
WORD_SLICE_BYTES = 2560 * 1024

# Arrays of about this many items fit in the CPU cache.
_CHUNK_ITEMS = 32_768

# Parallel arrays of sorted hashes and their values.
HashLookup = tuple[np.ndarray, np.ndarray]

# Fibonacci hashing constant (the golden ratio's first 64 fractional bits). Multiplying by it is a
# bijection on 64-bit integers.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# The shifts and multipliers of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class Words:
    """A batch of texts, tokenised on ASCII whitespace and dictionary-encoded.

    Text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``, where each id is an index into ``distinct``.
    """

    ids: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        return hash_texts(self.distinct)

    def parts(self) -> Iterator["Words"]:
        """Yield the texts in small chunks that share the ``distinct`` vocabulary."""
        for text_slice, word_slice in iter_segment_chunks(self.offsets):
            offsets = (
                self.offsets[text_slice.start : text_slice.stop + 1] - word_slice.start
            )
            yield Words(self.ids[word_slice], offsets, self.distinct)

    def runs_of_three(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of each word trigram."""
        text_indices = self.owners
        starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
        return starts, text_indices[starts]


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each text to match Spark's ``xxhash64``, as unsigned integers."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(42)), np.uint64, len(values)
    )


def hash_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a fast hash of each byte segment, eight bytes at a time. None may be empty."""
    n_chunks = (np.diff(offsets) + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    starts = np.arange(0, 8 * chunk_offsets[-1], 8) + np.repeat(
        offsets[:-1] - 8 * chunk_offsets[:-1], n_chunks
    )
    remaining_bytes = (np.repeat(offsets[1:], n_chunks) - starts).view(np.uint64)
    chunks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)[starts]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    prefix_sums = np.cumsum(mix(chunks + remaining_bytes * HASH_MULTIPLIER))
    return np.diff(prefix_sums[chunk_offsets[1:] - 1], prepend=np.uint64(0))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in _MIXING_STEPS:
        values ^= values >> shift
        values *= multiplier
    return values


def mix_scalar(value: int) -> int:
    """Apply :func:`mix` to a single integer without the overhead of an array."""
    value %= 2**64
    for shift, multiplier in _MIXING_STEPS:
        value = (value ^ value >> shift) * multiplier % 2**64
    return value


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of integers."""
    return mix(mix(~first.astype(np.uint64)) + second.astype(np.uint64))


def build_hash_lookup(hashes: np.ndarray, values: np.ndarray) -> HashLookup:
    keys, indices = np.unique(hashes, return_index=True)
    return keys, values[indices]


def unique_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``np.unique`` with index and inverse, but faster if most hashes differ in high bits."""
    mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = hashes & ~mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= mask
    order = order.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(np.argsort(sorted_hashes, kind="stable"))
        sorted_hashes = hashes.take(order)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty(len(hashes), np.int32)
    starts = np.flatnonzero(is_first)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes.take(starts), order.take(starts), inverse


def lookup_hashes(
    lookup: HashLookup, hashes: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    """Look up each hash by binary search, returning ``default`` where it is missing."""
    keys, values = lookup
    if not len(keys):
        return np.broadcast_to(default, hashes.shape)
    indices = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[indices] == hashes, values[indices], default)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_segment_chunks(offsets: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield a (segment slice, item slice) pair for each small chunk of whole segments."""
    boundaries = np.searchsorted(
        offsets, np.arange(_CHUNK_ITEMS, offsets[-1], _CHUNK_ITEMS)
    )
    for start, end in pairwise(np.unique([0, *boundaries, len(offsets) - 1])):
        yield slice(start, end), slice(offsets[start], offsets[end])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their byte offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def split_by_size(values: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split an array into even slices of about ``size`` bytes for texts, or items for lists."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)
    n_slices = -(-offsets[-1] // size)
    boundaries = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_slices + 1))
    )
    return [slice(start, end) for start, end in pairwise(boundaries)]


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into about ``size`` bytes of ``text``, whatever the session's batch size."""
    for batch in batches:
        for rows in split_by_size(batch["text"], size):
            yield batch[rows]
        # Arrow and NumPy use separate allocators, so neither can reuse memory the other retains.
        pa.default_memory_pool().release_unused()


def sliced_udf(
    function: Callable[..., pa.Array], result_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on bounded slices sized by its first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[rows] for column in columns]
            for rows in split_by_size(columns[0], size)
        )
        return pa.concat_arrays([function(*chunk) for chunk in chunks])

    return arrow_udf(apply, result_type)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
