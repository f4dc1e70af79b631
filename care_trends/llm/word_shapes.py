"""Word shape features: eight orthographic classes by four trailing punctuation classes."""

import string

import numpy as np
import pyarrow as pa

from care_trends.llm.arrays import utf8_bytes

_ENDINGS = ("", ",;:", ".", "!?")
N_SHAPES = 8 * len(_ENDINGS)

# Character class bit flags. Non-ASCII bytes are treated as part of a caseless letter.
_LOWER = 1
_UPPER = 2
_CASELESS = 4
_DIGIT = 8
_SYMBOL = 16
_ASCII_KINDS = {
    string.ascii_lowercase: _LOWER,
    string.ascii_uppercase: _UPPER,
    string.digits: _DIGIT,
    ",;:.!?'\"()-": 0,
}


def word_shapes(words: pa.Array) -> np.ndarray:
    """Return a shape ID in ``[0, N_SHAPES)`` for each word. Words must be non-empty."""
    flag_lookup = np.repeat(np.array([_SYMBOL, _CASELESS], np.uint8), 128)
    for characters, flag in _ASCII_KINDS.items():
        flag_lookup[list(characters.encode())] = flag
    ending_lookup = np.zeros(256, np.int64)
    for ending, characters in enumerate(_ENDINGS):
        ending_lookup[list(characters.encode())] = ending

    data, offsets = utf8_bytes(words)
    byte_flags = flag_lookup[data]
    lengths = np.diff(offsets)
    word_flags = np.bitwise_or.reduceat(byte_flags, offsets[:-1])
    # The first matching condition sets the class; the default is a long plain word.
    conditions = {
        "number": (word_flags & _DIGIT) > 0,
        "only marks": (word_flags & (_LOWER | _UPPER | _CASELESS)) == 0,
        "with symbols": (word_flags & _SYMBOL) > 0,
        "capitals": ((word_flags & (_LOWER | _UPPER)) == _UPPER) & (lengths > 1),
        "capitalised": byte_flags[offsets[:-1]] == _UPPER,
        "short": lengths <= 4,
        "medium": lengths <= 8,
    }
    word_class = np.select(
        list(conditions.values()), range(len(conditions)), len(conditions)
    )
    return word_class * len(_ENDINGS) + ending_lookup[data[offsets[1:] - 1]]
