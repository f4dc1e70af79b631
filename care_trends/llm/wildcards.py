"""Multi-pattern glob matching with the Shift-And algorithm (Baeza-Yates and Gonnet, 1992).

All patterns are packed into one bit vector of 64-bit words. Each has a start bit followed by one
bit per byte to match. For each input byte, the active states are shifted by one and ANDed with
that byte's mask. A star adds a self-loop to a state. The cost per byte is independent of the
input, so no text can trigger backtracking.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from care_trends.llm.arrays import utf8_bytes

_GLOB_TOKEN = re.compile(rb"\\.|\*\*+|.", re.DOTALL)
_ALL_BYTES = np.arange(256)
_NON_SLASH_BYTES = _ALL_BYTES[_ALL_BYTES != ord("/")]

# Number of 64-bit state words held in memory at once, regardless of text and pattern counts.
_STATE_WORDS = 1 << 18


def escape(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches ``text`` literally."""
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


@dataclass(frozen=True)
class WildcardAutomaton:
    """Bit-parallel automaton that matches glob patterns against entire texts, byte by byte.

    ``?`` matches any byte except a slash, ``*`` any sequence without a slash, and ``**`` any
    sequence. A backslash escapes the next character.
    """

    advance: np.ndarray
    stay: np.ndarray
    start: np.ndarray
    accept: np.ndarray
    last_bits: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> "WildcardAutomaton":
        """Compile ``patterns`` into transition masks, which take 64 bytes per pattern byte."""
        encoded = [pattern.encode() for pattern in patterns]
        n_words = (len(encoded) + sum(map(len, encoded))) // 64 + 1
        advance, stay = np.zeros((2, 256, n_words), np.uint64)
        start, accept = np.zeros((2, n_words), np.uint64)
        bit, last_bits = -1, []
        for pattern in encoded:
            bit += 1
            start[bit // 64] |= 1 << bit % 64
            for token in _GLOB_TOKEN.findall(pattern):
                if token.startswith(b"*"):
                    stay[
                        _NON_SLASH_BYTES if token == b"*" else _ALL_BYTES, bit // 64
                    ] |= (1 << bit % 64)
                else:
                    bit += 1
                    allowed = _NON_SLASH_BYTES if token == b"?" else token[-1]
                    advance[allowed, bit // 64] |= 1 << bit % 64
            accept[bit // 64] |= 1 << bit % 64
            last_bits.append(bit)
        return cls(advance, stay, start, accept, np.array(last_bits))

    def first_match(self, texts: pa.Array) -> pa.Array:
        """Return the index of the first matching pattern for each text, or null if none match."""
        data, offsets = utf8_bytes(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int32)
        batch_size = _STATE_WORDS // len(self.start) + 1
        for batch_start in range(0, len(texts), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            matches[rows] = self._lowest_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return pa.array(matches, mask=matches < 0)

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final states for a batch of texts, which must be sorted longest first."""
        states = np.tile(self.start, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self.stay[byte]
            active |= shifted & self.advance[byte]
        return states

    def _lowest_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accept
        word_index = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(accepted)), word_index]
        bit = 64 * word_index + np.bitwise_count(~word & (word - 1))
        return np.where(word != 0, np.searchsorted(self.last_bits, bit), -1)
