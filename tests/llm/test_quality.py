"""Test quality metrics and Kneser-Ney models against brute force, and low-quality text filtering."""

import math
import random
import re
import string
import subprocess
import sys
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import udf

from care_trends import storage
from care_trends.llm import quality, queries, text_blocks, word_model
from care_trends.llm.arrays import (
    Words,
    hash_texts,
    hash_words,
    unique_hashes,
    utf8_bytes,
)
from care_trends.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    N_FUNCTION_WORDS,
    N_TOKENS,
    KneserNeyModel,
    KneserNeyScorer,
)
from care_trends.llm.word_shapes import word_shapes
from tests.llm.corpus import (
    SYLLABLES,
    about,
    documents,
    sort_rows,
    generate_text,
    generate_document_rows,
    words_of,
)
from tests.support import collect_sorted_rows


def reference_metrics(text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def count_deduplicated_items(texts, extract_items):
    """Count items, weighting each text by the inverse size of its duplicate group.

    All texts with fewer than three words are treated as one group.
    """
    group_keys = [text if len(words_of(text)) > 2 else None for text in texts]
    counts = Counter()
    for text, group_key in zip(texts, group_keys):
        for item, n in Counter(extract_items(text)).items():
            counts[item] += Fraction(n, group_keys.count(group_key))
    return Counter({item: math.ceil(n) for item, n in counts.items()})


def extract_trigrams(tokens):
    padded = ["", "", *tokens, ""]
    return list(zip(padded, padded[1:], padded[2:]))


def reference_perplexities(texts):
    short_counts = count_deduplicated_items(
        texts, lambda t: [w for w in words_of(t) if len(w) <= 5 and w.isalpha()]
    )
    function_words = set(
        sorted(short_counts, key=lambda word: (-short_counts[word], word))[
            :N_FUNCTION_WORDS
        ]
    )

    def extract_shape_trigrams(text):
        words = words_of(text)
        shapes = word_shapes(pa.array(words, pa.string())).tolist()
        return extract_trigrams(
            w if w in function_words else shape for w, shape in zip(words, shapes)
        )

    return kneser_ney_perplexities(texts, extract_shape_trigrams)


def reference_spelling_perplexities(texts):
    def to_token(character):
        if not character.isascii():
            return ord(character) % 99
        return (
            character.lower()
            if character.isalpha()
            else "0" if character.isdigit() else "-"
        )

    def extract_char_trigrams(text):
        return [
            gram
            for word in words_of(text)
            for gram in extract_trigrams(map(to_token, word))
        ]

    return kneser_ney_perplexities(texts, extract_char_trigrams)


def kneser_ney_perplexities(texts, trigram_fn):
    """Fit an interpolated modified Kneser-Ney trigram model on the texts and score each of them."""
    levels, counts = [], count_deduplicated_items(texts, trigram_fn)
    for _ in range(3):
        n, discounts = Counter(counts.values()), [0, *FALLBACK_DISCOUNTS]
        for k in (1, 2, 3):
            if n[k] and n[1] + n[2]:
                estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                discounts[k] = estimate if 0 < estimate < k else discounts[k]
        totals = defaultdict(lambda: np.zeros(2))
        for gram, count in counts.items():
            totals[gram[:-1]] += count, discounts[min(count, 3)]
        levels.insert(0, (counts, discounts, totals))
        counts = Counter(gram[1:] for gram in counts)

    def compute_probability(gram):
        prob = 1 / N_TOKENS
        for order, (counts, discounts, totals) in enumerate(levels, start=1):
            count, (total, backoff_mass) = (
                counts[gram[-order:]],
                totals[gram[-order:-1]],
            )
            prob = (count - discounts[min(count, 3)] + backoff_mass * prob) / total
        return prob

    probs_per_text = (
        list(map(compute_probability, trigram_fn(text))) or [1] for text in texts
    )
    return [np.exp(-np.log(probs).mean()) for probs in probs_per_text]


def reference_word_perplexities(texts):
    """Yield each text's leave-one-out trigram perplexity, using discounts from the full corpus."""

    def build_levels(trigrams):
        bigrams = Counter(gram[1:] for gram in trigrams)
        return [Counter(gram[1:] for gram in bigrams), bigrams, trigrams]

    def estimate_discounts(counts):
        n = Counter(counts.values())
        discounts = [0, *FALLBACK_DISCOUNTS]
        for k in (1, 2, 3):
            estimate = n[k] and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            discounts[k] = estimate if 0 < estimate < k else discounts[k]
        return discounts

    corpus_counts = Counter(
        gram for text in texts for gram in extract_trigrams(words_of(text))
    )
    corpus_levels = build_levels(corpus_counts)
    for text in texts:
        grams = extract_trigrams(words_of(text))
        probs = np.full(len(grams), 1 / (len(corpus_levels[0]) + 1))
        for order, counts in enumerate(
            build_levels(corpus_counts - Counter(grams)), start=1
        ):
            discounts, totals, backoff_mass = (
                estimate_discounts(corpus_levels[order - 1]),
                Counter(),
                Counter(),
            )
            for gram, n in counts.items():
                totals[gram[:-1]] += n
                backoff_mass[gram[:-1]] += discounts[min(n, 3)]
            for i, gram in enumerate(grams):
                n, context = counts[gram[-order:]], gram[-order:-1]
                if total := totals[context]:
                    probs[i] = (
                        n - discounts[min(n, 3)] + backoff_mass[context] * probs[i]
                    ) / total
        yield np.exp(-np.log(probs).mean())


@pytest.fixture(scope="module")
def judged(docs):
    """Score the four languages (including null) with a broadcast limit that forces several passes."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "GRAMS_PER_BROADCAST", 6000)
        return quality.evaluate_quality(docs)


def test_metrics_match_reference(judged, rows):
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = sort_rows((doc_id, *reference_metrics(text)) for doc_id, text, _ in rows)
    assert collect_sorted_rows(judged, "doc_id", *columns) == expected
    assert judged.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_perplexities_match_reference_per_language(judged, rows):
    expected = []
    for lang in {lang for *_, lang in rows}:
        ids, texts, _ = zip(*(row for row in rows if row[2] == lang))
        expected += zip(ids, reference_perplexities(texts))
    assert collect_sorted_rows(judged, "doc_id", "perplexity") == about(expected, 1e-5)


def test_spelling_perplexities_match_reference(spark, rows):
    ids, texts, _ = zip(*rows)
    scored_df = quality.evaluate_quality(
        documents(spark, [(*row, "en") for row in zip(ids, texts)])
    )
    expected = about(zip(ids, reference_spelling_perplexities(texts)), 1e-5)
    assert collect_sorted_rows(scored_df, "doc_id", "spelling_perplexity") == expected


def test_word_perplexities_match_full_vocabulary_reference(spark, monkeypatch):
    monkeypatch.setattr(word_model, "TOKENS_PER_SHARD", 500)
    rng = random.Random(0)
    vocabulary = [f"word{n}" for n in range(2000)]
    weights = [1 / (rank + 5) for rank in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=200)) for _ in range(30)]
    texts = [
        f"{text} so be it" + " and so on" * (n % 4) for n, text in enumerate(texts)
    ]
    rows, expected = [], []
    for lang, lang_texts in {
        "en": texts[:20],
        None: [*texts[15:], None],
        "de": texts[:1],
    }.items():
        ids = [None, *range(len(lang_texts) - 1)]
        rows += [(*row, lang) for row in zip(ids, lang_texts)]
        expected += zip(ids, reference_word_perplexities(lang_texts))
    scored_df = quality.evaluate_quality(documents(spark, rows + rows[:2]))
    assert collect_sorted_rows(scored_df, "doc_id", "word_perplexity") == about(
        expected + expected[:2]
    )


def test_reads_input_once_and_deletes_intermediate_counts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "shared_root", lambda _: str(tmp_path))
    rng = random.Random(0)
    n_read = spark.sparkContext.accumulator(0)
    texts = [" ".join(str(rng.random()) for _ in range(2000)) for _ in range(20)]
    count_reads_udf = udf(lambda text: n_read.add(1) or text, "string")
    docs = documents(spark, [(*row, "en") for row in enumerate(texts)])
    assert quality.evaluate_quality(
        docs.withColumn("text", count_reads_udf("text"))
    ).count() == len(texts)
    assert n_read.value == len(texts)
    remaining_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert remaining_bytes < sum(map(len, texts)) / 10


def test_word_perplexities_are_exact_with_small_blocks_shards_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(text_blocks, "MIN_TOKENS_PER_STEP", 2500)
    monkeypatch.setattr(word_model, "TOKENS_PER_SHARD", 100)
    rng = random.Random(0)
    vocabulary = [f"wörd{n}" * (1 + n % 3) for n in range(900)]
    # No two texts share a duplicate group, so each has full weight, as in the reference model.
    texts = [
        ("{} {} the " * 70).format(*rng.choices(vocabulary, k=140)) for _ in range(25)
    ]
    texts = [text + "so be it " * n for n, text in enumerate(texts)]
    scored_df = quality.evaluate_quality(
        documents(spark, [(*row, "en") for row in enumerate(texts)])
    )
    expected = about(enumerate(reference_word_perplexities(texts)))
    assert collect_sorted_rows(scored_df, "doc_id", "word_perplexity") == expected


def test_scoring_task_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['care_trends'] = None; pickle.load(sys.stdin.buffer)"
    pickled_task = cloudpickle.dumps(quality._compute_batch_metrics)
    subprocess.run([sys.executable, "-c", script], input=pickled_task, check=True)


def test_unique_hashes_distinguishes_low_bits():
    rng = np.random.default_rng(0)
    high, low = rng.integers(0, 16, (2, 1000), np.uint64)
    hashes = high << 60 | low
    assert all(
        map(np.array_equal, unique_hashes(hashes), np.unique(hashes, True, True))
    )


def test_word_hashes_are_distinct_and_position_independent():
    fragments = ["\0", "a", "b" * 8]
    words = [
        "".join(parts) for n in range(1, 6) for parts in product(fragments, repeat=n)
    ]
    forward, backward = (
        hash_words(*utf8_bytes(pa.array(words[::step]))) for step in (1, -1)
    )
    assert len(set(forward)) == len(words) and np.array_equal(forward, backward[::-1])


def test_rejects_duplicated_word_salad_and_wrong_language(spark, larger_dir):
    # Deliberately corrupted synthetic texts: longer words are swapped for others of the same shape.
    corpus = pd.read_parquet(
        f"{larger_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    typical_docs = corpus[corpus.text.str.len().between(1000, 4000)]
    english, german = (
        list(typical_docs.text[typical_docs.lang == lang]) for lang in ("en", "de")
    )
    words = sorted(
        {word for text in english for word in words_of(text) if len(word) > 5}
    )
    shape_by_word = dict(zip(words, word_shapes(pa.array(words))))
    words_by_shape = defaultdict(list)
    for word, shape in shape_by_word.items():
        words_by_shape[shape].append(word)
    rng = random.Random(0)
    swapped_words = [
        rng.choice(words_by_shape[shape_by_word[w]]) if w in shape_by_word else w
        for w in words_of(english[0])
    ]
    bad_texts = [" ".join(rng.choices(words, k=200))] * 2 + german[:3]
    extra_rows = [
        (-n, text, "en")
        for n, text in enumerate([english[0], " ".join(swapped_words), *bad_texts], 1)
    ]
    scored_df = quality.evaluate_quality(
        documents(spark, [*corpus.itertuples(index=False), *extra_rows])
    )
    original, swapped, *bad_rows = (
        scored_df.where("doc_id < 0").sort("doc_id", ascending=False).collect()
    )
    assert swapped.word_perplexity > 2 * original.word_perplexity
    assert len(bad_rows) == len(bad_texts)
    assert all(
        row.word_perplexity > row.word_highest and not row.kept for row in bad_rows
    )


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(docs):
    english_key = int(hash_texts(pa.array(["en"])).view(np.int64)[0])
    scorer = KneserNeyScorer(3, **KneserNeyModel.fit(docs).arrays([english_key]))
    probs = scorer.probabilities(english_key, np.arange(N_TOKENS**3)).reshape(
        -1, N_TOKENS
    )
    assert np.allclose(probs.sum(axis=1), 1, atol=1e-5) and probs.min() > 0
    unseen_lang_perplexities = scorer.perplexities(
        0, Words.of(pa.array(["any text", ""]))
    )
    assert unseen_lang_perplexities == pytest.approx([N_TOKENS] * 2)


def test_drops_low_quality_text_but_keeps_duplicates_and_other_valid_documents(spark):
    # Deliberately corrupted synthetic texts.
    words = words_of(generate_text("junk", 120))
    bad_texts = [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)]
    valid_rows = [
        (n, generate_text(n, 2000), "en") for n in range(60)
    ] + generate_document_rows(30)
    valid_rows += [
        (500 + n, generate_text("copied", 100, "de"), "de") for n in range(60)
    ]
    valid_rows += [
        (600 + n, f"{generate_text(-1, 100, 'ru')} {generate_text(n, 5, 'ru')}", "ru")
        for n in range(60)
    ]
    docs = documents(
        spark, valid_rows + [(900 + n, text, "en") for n, text in enumerate(bad_texts)]
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "lang") == sort_rows(
        valid_rows
    )


def test_atypical_word_order_exceeds_perplexity_threshold(spark):
    rng, syllables = random.Random(0), SYLLABLES["en"]
    ordered_sequences = [
        [word for word in syllables * 20 if rng.random() < 0.9] for _ in range(40)
    ]
    shuffled_sequence = rng.sample(ordered_sequences[0], 60)
    texts = [
        " ".join(
            f"{word} {rng.random()}" if i % 2 else word for i, word in enumerate(words)
        )
        for words in [shuffled_sequence, *ordered_sequences]
    ]
    scored_df = quality.evaluate_quality(
        documents(spark, [(*row, "en") for row in enumerate(texts)])
    )
    rejected_df = scored_df.where("NOT kept").selectExpr(
        "doc_id", "perplexity > highest"
    )
    assert collect_sorted_rows(rejected_df) == [(0, True)]


def test_most_shuffled_texts_exceed_perplexity_threshold(spark, larger_dir):
    # Deliberately corrupted synthetic texts.
    corpus = pd.read_parquet(
        f"{larger_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    english = corpus[corpus.lang == "en"]
    rng = random.Random(1)
    word_lists = [
        words for words in map(words_of, english.text) if 150 <= len(words) <= 600
    ][-100:]
    shuffled_rows = [
        (-n, " ".join(rng.sample(w, len(w))), "en") for n, w in enumerate(word_lists, 1)
    ]
    scored_df = quality.evaluate_quality(
        documents(spark, [*english.itertuples(index=False), *shuffled_rows])
    )
    outlier_ids = (
        scored_df.where("NOT base_failed AND perplexity > highest").toPandas().doc_id
    )
    assert (outlier_ids < 0).sum() > 50 and (outlier_ids >= 0).sum() < len(
        english
    ) / 1000


def test_drops_prose_like_gibberish_but_keeps_foreign_quotations(spark):
    # Deliberately corrupted synthetic texts: only their short words are left intact.
    rng = random.Random(0)

    def randomize_letters(match):
        return "".join(rng.choices(string.ascii_lowercase, k=len(match[0])))

    bad_rows = [
        (900 + n, re.sub("[a-z]{4,}", randomize_letters, generate_text(-n, 150)), "en")
        for n in (1, 2, 3)
    ]
    quotation_row = (
        800,
        f"{generate_text(800, 80, 'en')} {generate_text(801, 80, 'de')}",
        "en",
    )
    valid_rows = [*generate_document_rows(90), quotation_row]
    filtered_df = quality.filter_by_quality(documents(spark, valid_rows + bad_rows))
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "lang") == sort_rows(
        valid_rows
    )


def test_verdicts_agree_with_labels(spark, sample_dir):
    verdicts = (
        queries.quality_verdicts(spark, sample_dir).where("NOT base_failed").toPandas()
    )
    labelled = verdicts.merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    pass_rate = labelled.groupby("quality").kept.mean()
    assert pass_rate[0] < 0.05 and pass_rate[1] > 0.99


def test_empty_input_returns_no_verdicts(no_docs):
    assert collect_sorted_rows(quality.evaluate_quality(no_docs)) == []
