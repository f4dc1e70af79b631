"""Test rank-order language profiles against a reference implementation and on held-out documents."""

from collections import Counter

import pandas as pd
import pytest

from care_trends.llm import queries
from care_trends.llm.language_id import (
    MIN_SCORE,
    PROFILE_SIZE,
    filter_known_languages,
    fit_language_profiles,
)
from tests.llm.corpus import documents, sort_rows, generate_text, generate_document_rows
from tests.support import collect_sorted_rows


def reference_profile(texts, size):
    normalized = "".join(
        c.lower()[0] if c.isalpha() else " " for c in " ".join(filter(None, texts))
    )
    ngram_counts = Counter(
        f" {word} "[start : start + n]
        for word in normalized.split()
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    del ngram_counts[" "]
    ranked = sorted(ngram_counts, key=lambda ngram: (-ngram_counts[ngram], ngram))[
        :size
    ]
    return {ngram: rank for rank, ngram in enumerate(ranked)}


@pytest.mark.parametrize("size", [PROFILE_SIZE, 12])
def test_predictions_match_reference_out_of_place_distance(docs, rows, size):
    profiles = {
        lang: reference_profile([row[1] for row in rows if row[2] == lang], size)
        for lang in ("de", "en", "ru")
    }

    def predict(text):
        if not (doc_profile := reference_profile([text], size)):
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - doc_profile[g]) if g in ranks else size
                    for g in doc_profile
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        return lang, 1 - distance / (size * len(doc_profile))

    predictions_df = docs.select(
        "doc_id", fit_language_profiles(docs, size).identify().alias("found")
    )
    expected = sort_rows((doc_id, *predict(text)) for doc_id, text, _ in rows)
    assert collect_sorted_rows(predictions_df, "doc_id", "found.*") == [
        pytest.approx(row) for row in expected
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = (
        queries.language_predictions(spark, sample_dir).where("held_out").toPandas()
    )
    merged = predictions.merge(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    assert len(merged) > 250 and (merged.lang == merged.lang_pred).mean() > 0.98


def test_drops_unknown_languages_and_fills_missing_labels(spark):
    valid_rows = generate_document_rows(30) * 2
    unlabelled_text = generate_text(99, 60, "ru")
    unknown_rows = [
        (100, "καλημέρα κόσμε " * 9, None),
        (101, "12345", "en"),
        (102, None, "en"),
    ]
    docs = documents(spark, [*valid_rows, (99, unlabelled_text, None), *unknown_rows])
    filtered_df = filter_known_languages(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "lang") == sort_rows(
        [*valid_rows, (99, unlabelled_text, "ru")]
    )


def test_drops_unknown_language_in_known_script(spark, sample_dir):
    # A synthetic Italian paragraph.
    italian = """La mattina presto il mercato del paese si riempie di gente che cerca frutta fresca
        e pane appena sfornato. I venditori chiamano i clienti ad alta voce, mentre i bambini
        corrono tra le bancarelle e gli anziani discutono del tempo seduti davanti alla stazione.
        Verso mezzogiorno la piazza lentamente si svuota e restano soltanto le cassette."""
    corpus = pd.read_parquet(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    high_quality_ids = (
        pd.read_parquet(f"{sample_dir}/labels.parquet").query("quality == 1").doc_id
    )
    held_out = corpus[
        corpus.doc_id.isin(high_quality_ids) & (corpus.text.str.len() > 200)
    ].head(100)
    rows = [*corpus.drop(held_out.index).itertuples(index=False), (-1, italian, None)]
    docs = documents(
        spark, rows + [(*row, None) for row in zip(held_out.doc_id, held_out.text)]
    )
    (prediction,) = (
        docs.where("doc_id = -1").select(fit_language_profiles(docs).identify()).first()
    )
    lang_by_doc_id = dict(
        collect_sorted_rows(filter_known_languages(docs), "doc_id", "lang")
    )
    assert prediction.score > MIN_SCORE and -1 not in lang_by_doc_id
    assert (held_out.doc_id.map(lang_by_doc_id) == held_out.lang).mean() >= 0.98


def test_unlabelled_corpus_predicts_und_and_drops_only_texts_without_letters(
    spark, no_docs
):
    docs = documents(spark, [(1, "some words", None), (2, "123", None)])
    assert (
        collect_sorted_rows(docs, fit_language_profiles(no_docs).identify())
        == [(("und", 0.0),)] * 2
    )
    assert collect_sorted_rows(filter_known_languages(docs), "doc_id") == [(1,)]
