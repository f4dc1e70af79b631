"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of code points is hashed, and the minimum of each sliding window of ``window`` hashes
is selected, taking the rightmost on ties. Texts that share a substring of ``k + window - 1`` code
points are guaranteed to share a hash, while matches shorter than ``k`` are not detected. No shuffle
is required.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    lit,
    size,
    transform,
    try_divide,
)

from care_trends.llm.arrays import (
    code_points,
    mix,
    lengths_to_offsets,
    sliced_udf,
    make_struct_array,
)
from care_trends.llm.frames import sanitise_text

# The noise threshold is about four words; matches of 64 code points (ten words) are always found.
NGRAM_LENGTH = 25
WINDOW = 40

# A k-gram's hash is the top 48 bits of its bit-mixed polynomial hash in this base, modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15

# The remaining 16 bits store a position, so long texts are processed in overlapping tiles.
_POSITION_BITS = 16
_TILE_SIZE = 1 << _POSITION_BITS
_POSITION_MASK = _TILE_SIZE - 1


def fingerprint(
    text: Column | str, k: int = NGRAM_LENGTH, window: int = WINDOW
) -> Column:
    """Return the zero-based ``position`` and ``hash`` of each selected k-gram, in text order.

    A text with fewer than ``window`` k-grams keeps its minimum hash, a text shorter than ``k`` is
    hashed whole, and a null or empty text yields an empty array.
    """
    if k < 1 or window < 1 or k + window > _TILE_SIZE // 2:
        raise ValueError(
            f"k and window must be positive, and together at most {_TILE_SIZE // 2}"
        )
    winnow_udf = sliced_udf(
        partial(_winnow_texts, k, window), "array<struct<position:int, hash:long>>"
    )
    return winnow_udf(sanitise_text(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:HASH`` pairs."""
    pairs = transform(
        entries, lambda x: concat_ws(":", x["position"], F.hex(x["hash"]))
    )
    return array_join(pairs, ",")


class _Winnower:
    def __init__(self, k: int, window: int):
        self.k, self.window = k, window
        self.powers = np.cumprod(np.full(_TILE_SIZE, HASH_BASE, np.uint64))
        self.inverses = np.cumprod(
            np.full(_TILE_SIZE, pow(HASH_BASE, -1, 2**64), np.uint64)
        )
        self.places = np.arange(_TILE_SIZE, dtype=np.uint64)

    def winnow(self, codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        overlap = self.k + self.window - 2
        positions = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        last_position = -1
        n_windows = max(len(codepoints) - overlap, min(len(codepoints), 1))
        for start in range(0, n_windows, _TILE_SIZE - overlap):
            minima = self._window_minima(
                self._rolling_hashes(codepoints[start : start + _TILE_SIZE])
            )
            minima_positions = start + (~minima & _POSITION_MASK).astype(np.int64)
            is_new = minima_positions > last_position
            positions.append(minima_positions[is_new])
            hashes.append(minima[is_new] >> _POSITION_BITS)
            last_position = minima_positions[-1]
        return np.concatenate(positions), np.concatenate(hashes)

    def _rolling_hashes(self, codepoints: np.ndarray) -> np.ndarray:
        """Hash each k-gram as the difference of two prefix sums, rescaled to start at power 0."""
        k = min(self.k, len(codepoints))
        prefix_sums = np.zeros(len(codepoints) + 1, np.uint64)
        np.cumsum(
            (codepoints + 1) * self.powers[: len(codepoints)], out=prefix_sums[1:]
        )
        return mix(
            (prefix_sums[k:] - prefix_sums[:-k]) * self.inverses[: len(prefix_sums) - k]
        )

    def _window_minima(self, hashes: np.ndarray) -> np.ndarray:
        """Return the distinct sliding-window minima.

        The low bits decrease with position, so ties resolve to the rightmost hash.
        """
        minima = (hashes | _POSITION_MASK) - self.places[: len(hashes)]
        span, window = 1, min(self.window, len(hashes))
        while span < window:
            step = min(span, window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        return minima[np.concatenate([[True], minima[1:] != minima[:-1]])]


def _winnow_texts(k: int, window: int, texts: pa.Array) -> pa.Array:
    winnower = _Winnower(k, window)
    positions, hashes = zip(
        *(winnower.winnow(code_points(text)) for text in texts.to_pylist())
    )
    entries = make_struct_array(
        position=np.concatenate(positions).astype(np.int32),
        hash=np.concatenate(hashes).astype(np.int64),
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, positions))), entries
    )
