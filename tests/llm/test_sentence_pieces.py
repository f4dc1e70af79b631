"""Test BPE-dropout against SentencePiece, against a reference encoder, and by round trip."""

from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import lit, xxhash64

from care_trends.llm import queries
from care_trends.llm.arrays import mix
from care_trends.llm.sentence_pieces import PieceModel
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(
        queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


def reference_encode(processor, text, key, dropout):
    """Encode text by repeatedly merging the highest-scoring pair that dropout doesn't skip.

    Every character must be in the vocabulary.
    """
    symbols = dict(enumerate(f" {text}".replace(" ", "\u2581")))

    def is_merge_allowed(position, piece_id):
        return mix(mix(np.array([key]) + position) + piece_id)[0] >> 32 >= round(
            dropout * 2**32
        )

    while True:
        positions = sorted(symbols)
        pairs = [
            (a, b, processor.piece_to_id(symbols[a] + symbols[b]))
            for a, b in pairwise(positions)
        ]
        candidates = [
            (-processor.get_score(p), a, b)
            for a, b, p in pairs
            if p and is_merge_allowed(a, p)
        ]
        if not candidates:
            return [processor.piece_to_id(symbols[position]) for position in positions]
        _, left, right = min(candidates)
        symbols[left] += symbols.pop(right)


def test_ids_match_sentencepiece_without_dropout(spark, rows, model, library):
    repetitive_rows = [
        (0, "a" + " " * n + "b  <s> " + "internationalisation" * n, None)
        for n in (3, 17, 70)
    ]
    docs = documents(spark, rows + repetitive_rows).filter(
        "NOT contains(text, '\u2581')"
    )
    for text, ids in collect_sorted_rows(
        docs, "text", model.encode("text", "doc_id", dropout=0)
    ):
        assert ids == library.encode(text)


def test_dropout_skips_exactly_the_merges_selected_by_hash(spark, model, library):
    texts = [generate_text(n, 12).replace("\n", "   ") for n in range(20)] + [
        "thereandback" * 9
    ]
    docs = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    salt_col = xxhash64(lit(7).cast("long"), "doc_id")
    for text, salt, ids in collect_sorted_rows(
        docs, "text", salt_col, model.encode("text", "doc_id", 0.3, seed=7)
    ):
        assert ids == reference_encode(library, text, salt, 0.3)
        assert library.decode(ids) == text


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_encode_decode_round_trip(docs, model, dropout):
    decoded_col = model.decode(model.encode("text", "doc_id", dropout))
    assert all(
        text == decoded
        for text, decoded in collect_sorted_rows(docs, "text", decoded_col)
    )


def test_segmentations_vary_by_seed_and_key_but_not_by_partitioning(spark, model):
    duplicates_df = documents(
        spark, [(n, generate_text(0, 100), None) for n in range(10)]
    )
    encoded_cols = [model.encode("text", "doc_id", seed=seed) for seed in (1, 2)]
    encodings = collect_sorted_rows(duplicates_df, *encoded_cols)
    assert len({tuple(ids) for row in encodings for ids in row}) == 20
    assert collect_sorted_rows(duplicates_df.repartition(1), *encoded_cols) == encodings


def test_decode_handles_special_and_invalid_ids(spark, model, library, no_docs):
    word_id = library.piece_to_id("\u2581the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        [1, word_id, 2],
        [word_id, lead_byte_id],
        [],
        None,
        [word_id, 32_000],
        [-1],
        [None],
    ]
    ids_df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    texts = [text for _, text in collect_sorted_rows(ids_df, "n", model.decode("ids"))]
    assert texts == ["the", "the\ufffd", "", None, None, None, None]
    assert collect_sorted_rows(no_docs, model.encode("text", "doc_id")) == []


def test_sample_corpus_round_trip(spark, sample_dir):
    encoded_df = queries.dropout_encodings(spark, sample_dir)
    assert collect_sorted_rows(encoded_df.select("round_trip").distinct()) == [(True,)]
