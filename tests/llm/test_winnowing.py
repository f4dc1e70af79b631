"""Test winnowing against a reference implementation and verify its detection guarantee."""

import pytest

from care_trends.llm.winnowing import (
    HASH_BASE,
    NGRAM_LENGTH,
    WINDOW,
    format_fingerprint,
    fingerprint,
    jaccard_similarity,
)
from tests.llm.corpus import sort_rows, generate_text
from tests.support import collect_sorted_rows


def reference_hash(gram):
    value = 0
    for character in reversed(gram):
        value = (value * HASH_BASE + ord(character) + 1) % 2**64
    for shift, factor in [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)]:
        value = (value ^ value >> shift) * factor % 2**64
    return value >> 16


def reference_fingerprint(text, k, window):
    if not text:
        return []
    hashes = [
        reference_hash(text[start : start + k])
        for start in range(max(len(text) - k, 0) + 1)
    ]
    selected_positions = {
        min(
            reversed(range(len(hashes))[start : start + window]), key=hashes.__getitem__
        )
        for start in range(max(len(hashes) - window, 0) + 1)
    }
    return [(position, hashes[position]) for position in sorted(selected_positions)]


@pytest.mark.parametrize("k, window", [(NGRAM_LENGTH, WINDOW), (2, 7), (3, 1)])
def test_selects_rightmost_minimum_hash_per_window(docs, rows, k, window):
    expected = sort_rows(
        (doc_id, reference_fingerprint(text, k, window)) for doc_id, text, _ in rows
    )
    assert (
        collect_sorted_rows(docs, "doc_id", fingerprint("text", k, window)) == expected
    )


def test_detects_and_locates_shared_passage_of_guaranteed_length(spark):
    passages = [generate_text(n, 40)[: NGRAM_LENGTH + WINDOW - 1] for n in range(200)]
    pairs = [
        (n, "<" * n + text + generate_text(-n, 30), text + ">")
        for n, text in enumerate(passages)
    ]
    pairs_df = spark.createDataFrame(pairs, "shift int, a string, b string")
    for shift, fingerprint_a, fingerprint_b in collect_sorted_rows(
        pairs_df, "shift", fingerprint("a"), fingerprint("b")
    ):
        assert {(position - shift, value) for position, value in fingerprint_a} & set(
            map(tuple, fingerprint_b)
        )


def test_jaccard_similarity_ranges_from_zero_to_one(spark):
    text = generate_text(1, 400)
    other_text = generate_text(2, 400)
    pairs = [
        (text, text),
        (text, text[: len(text) // 2]),
        (text, other_text),
        (text, None),
        ("", None),
    ]
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(indexed_pairs, "n int, a string, b string")
    similarities = collect_sorted_rows(
        pairs_df, "n", jaccard_similarity(fingerprint("a"), fingerprint("b"))
    )
    assert [value for _, value in similarities] == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        0,
        1,
    ]


def test_formats_fingerprint_as_string(spark, no_docs):
    texts_df = spark.createDataFrame([("ab",), (None,)], "text string")
    assert collect_sorted_rows(texts_df, format_fingerprint(fingerprint("text"))) == [
        ("",),
        (f"0:{reference_hash('ab'):X}",),
    ]
    assert collect_sorted_rows(no_docs, fingerprint("text")) == []
