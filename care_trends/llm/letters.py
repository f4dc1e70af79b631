"""Encode the characters of words from any script into a fixed-size alphabet."""

import string

import numpy as np
import pyarrow as pa

from care_trends.llm.arrays import code_points, utf8_bytes

_DIGIT, _MARK, _FIRST_BEYOND_ASCII = 26, 27, 28


def encode_characters(words: pa.Array, alphabet_size: int) -> np.ndarray:
    """Return an id below ``alphabet_size`` for each character of the concatenated words.

    Each ASCII letter has its own case-insensitive id, digits share one id, and all other ASCII
    characters share another. Non-ASCII characters are mapped by code point modulo the number of
    remaining ids, which avoids collisions between letters of the same alphabet.
    """
    ascii_lookup = np.full(128, _MARK, np.int32)
    ascii_lookup[list(string.ascii_letters.encode())] = np.tile(np.arange(26), 2)
    ascii_lookup[list(string.digits.encode())] = _DIGIT
    chars = code_points(utf8_bytes(words)[0].tobytes().decode())
    char_ids = ascii_lookup.take(chars, mode="clip")
    non_ascii = np.flatnonzero(chars >= len(ascii_lookup))
    char_ids[non_ascii] = _FIRST_BEYOND_ASCII + chars[non_ascii] % (
        alphabet_size - _FIRST_BEYOND_ASCII
    )
    return char_ids
