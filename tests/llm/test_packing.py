"""Test token pieces against full-text tokenization, and sequence packing against brute force."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from care_trends.llm import queries, tokens
from care_trends.llm.packing import assemble_sequences, pack_pieces, plan_sequences
from tests.llm.corpus import sort_rows
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.,'aZé1",
    "'ll",
    "<|endoftext|>",
    "\U0010fffd",
]


@pytest.fixture(scope="module")
def path():
    return queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word(path):
    return tokens._WordTokenizer(Path(path).read_text(encoding="utf-8"))


def check_sequence_lengths(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    spans_by_sequence = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        spans_by_sequence[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*spans) for spans in spans_by_sequence.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return [sum(spans[-1]) for spans in spans_by_sequence.values()]


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encode, by_word, texts):
    ids, offsets = by_word.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("space", ["\n\n", "a\n\n", "  ", "\t\n\n", " "])
def test_whitespace_before_added_token_is_not_split(encode, by_word, space):
    text = f"{space}<|endoftext|>{space}<b"
    assert by_word.encode(pa.array([text]))[0].tolist() == encode(text)


@given(st.lists(st.integers(1, 20), max_size=10))
@settings(deadline=None, database=None)
def test_each_sequence_maximizes_fill_from_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for combination, repeats in plan_sequences(Counter(lengths), 20):
        for _ in range(repeats):
            subset_sums = (
                sum(subset)
                for n in range(11)
                for subset in combinations(remaining.elements(), n)
            )
            assert sum(combination.elements()) == max(
                total for total in subset_sums if total <= 20
            )
            assert combination <= remaining
            remaining -= combination
    assert not remaining


def test_every_token_is_packed_once_and_only_first_pieces_are_short(docs, rows, encode):
    expected = []
    for doc_id, text, _ in rows:
        ids = np.array([*encode(text), 0], "<u4")
        starts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids), 2048)]
        for piece_index, (start, piece_ids) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_ids),
                    zlib.crc32(piece_ids.tobytes()),
                )
            )
    packed_df = pack_pieces(queries.document_pieces(docs))
    assert collect_sorted_rows(
        packed_df.drop("ids", "sequence_id", "offset")
    ) == sort_rows(expected)
    sequence_lengths = check_sequence_lengths(packed_df, 2048)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    sequence_lengths = check_sequence_lengths(
        queries.packed_sequences(spark, sample_dir), 2048
    )
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2048


def test_packing_outperforms_first_fit_decreasing(spark):
    lengths = [5, 4, 4, 3, 2, 2] * 300 + [10] * 1000
    columns = ["length", "place", "odd.name", "sequence_id", "offset"]
    packed_df = pack_pieces(
        spark.createDataFrame([(n, *"wxyz") for n in lengths], columns), 10
    )
    assert packed_df.columns == columns
    assert check_sequence_lengths(packed_df, 10) == [10] * 1600


def test_assembles_sequences_from_pieces(spark, path, encode):
    docs = spark.createDataFrame(
        [(1, "one two three"), (2, "four")], "doc_id long, text string"
    )
    sequences = assemble_sequences(
        pack_pieces(tokens.tokenize_to_pieces(docs, path, 6, 9), 6)
    )
    ids = np.array([*encode("one two three"), 9, *encode("four"), 9], "<u4").tobytes()
    assert collect_sorted_rows(sequences) == [(0, 6, [0, 4], ids)]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.createDataFrame([(length,), (3,)], "length long"), 10)
