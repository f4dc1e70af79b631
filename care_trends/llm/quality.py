"""Document quality filtering by length and repetition heuristics and n-gram perplexity bands.

Each language has one perplexity band for form (text structure) and one for spelling. Text above
them is structured atypically for the language or contains gibberish words. Text below them is too
predictable to be prose, such as menus, keyword lists, all-caps text and runs of symbols.

A word-level model over the language's full vocabulary adds an upper bound that rejects word salad
and text in another language. It has no lower bound, because good documents that share passages with
others can have a word perplexity as low as a menu's.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    percentile,
)

from care_trends.llm.arrays import HashLookup, Words, segment_sums, utf8_bytes
from care_trends.llm.crowds import (
    CLUSTER_ARRAYS,
    compute_cluster_weights,
    describe_families,
    find_oversized_clusters,
)
from care_trends.llm.frames import ROW_KEY, join_documents, stored
from care_trends.llm.kneser_ney import KneserNeyModel, KneserNeyScorer, validate_order
from care_trends.llm.text_blocks import TextBlocks, iter_blocks, get_block_words
from care_trends.llm.word_model import WordModel, fit_word_model

SYMBOLS = b"#*$%&|<>"

# About 100 MB of n-grams, enough for at least three complete language models.
GRAMS_PER_BROADCAST = 8_000_000

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PERPLEXITIES = "perplexity double, spelling_perplexity double, word_perplexity double"
_MEASURES = " long, ".join((*ROW_KEY, "language", "family", *_COUNTS, _PERPLEXITIES))

# Maps each perplexity column to its lower and upper bound columns.
_BANDS = {
    "perplexity": ("lowest", "highest"),
    "spelling_perplexity": ("spelling_lowest", "spelling_highest"),
    "word_perplexity": ("word_lowest", "word_highest"),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A band extends ``reach`` interquartile ranges beyond a language's quartiles, on a log scale. It
    always covers a factor of ``least_ratio`` around the median, so that a small or uniform language
    doesn't get an overly narrow band. Good documents vary far more in vocabulary than in form, so
    word perplexity uses ``least_word_ratio`` instead. The upper bound on form perplexity uses
    ``least_upper_ratio``, since shuffling a text's words only doubles that perplexity.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 3
    reach: float = 3.0
    least_ratio: float = 2.5
    least_upper_ratio: float = 1.8
    least_word_ratio: float = 5.0


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for every document.

    Words are split on ASCII whitespace; a null or empty text has none and so is ``base_failed``.
    ``word_chars`` counts their code points and ``n_symbols`` the characters in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    the words covered by a repeated trigram. A document is kept if it passes the length and
    repetition checks, its form ``perplexity`` is between ``lowest`` and ``highest``, its
    ``spelling_perplexity`` between ``spelling_lowest`` and ``spelling_highest``, and its
    ``word_perplexity`` between ``word_lowest`` (0) and ``word_highest``. The bounds are null for a
    language in which every document is ``base_failed``. A null ``lang`` is treated as a separate
    language.
    """
    metrics = _compute_metrics(docs, rules.order).withColumn(
        "base_failed",
        (col("n_words") < rules.min_words)
        | (100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")),
    )
    bands = _compute_perplexity_bands(metrics.where("NOT base_failed"), rules)
    band_checks = (
        col(name).between(*map(col, bounds)) for name, bounds in _BANDS.items()
    )
    return metrics.join(broadcast(bands), "language", "left").select(
        *ROW_KEY,
        *_COUNTS,
        "base_failed",
        reduce(and_, band_checks, ~col("base_failed")).alias("kept"),
        *(column for name, bounds in _BANDS.items() for column in (name, *bounds)),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    rejected = stored(evaluate_quality(docs, rules).where("NOT kept").select(*ROW_KEY))
    return join_documents(docs, rejected, "left_anti")


def _compute_metrics(docs: DataFrame, order: int) -> DataFrame:
    """Fit all models from one scan of the texts, then score languages in broadcast-sized groups."""
    validate_order(order)
    with closing(
        TextBlocks(docs, (*CLUSTER_ARRAYS, "n_dup_lines"), _extract_text_features)
    ) as blocks:
        oversized_clusters = find_oversized_clusters(blocks.frame)
        word_model = fit_word_model(blocks, oversized_clusters, order)
        model = KneserNeyModel.fit_blocks(blocks, oversized_clusters, order)
        score_languages = partial(
            _compute_language_metrics, blocks.frame, model, word_model
        )
        return reduce(
            DataFrame.union, map(score_languages, model.portions(GRAMS_PER_BROADCAST))
        )


def _extract_text_features(
    language: int, texts: pa.Array, words: Words
) -> dict[str, np.ndarray]:
    n_dup_lines = map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
    cluster_features = describe_families(language, texts, words)
    return cluster_features | {"n_dup_lines": np.fromiter(n_dup_lines, np.int64)}


def _compute_language_metrics(
    blocks: DataFrame, model: KneserNeyModel, of_words: WordModel, languages: list[int]
) -> DataFrame:
    arrays = blocks.sparkSession.sparkContext.broadcast(model.arrays(languages))
    score_batches = partial(_compute_batch_metrics, of_words, model.crowds, arrays)
    language_blocks = blocks.where(col("language").isin(languages))
    metrics = stored(language_blocks.mapInArrow(score_batches, _MEASURES))
    arrays.unpersist()
    return metrics


def _compute_perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's perplexity bands, counting each duplicate cluster only once."""
    quartiles = (
        metrics.groupBy("language", "family")
        .agg(*(F.round(ln(F.min(name)), 3).alias(name) for name in _BANDS))
        .groupBy("language")
        .agg(*(percentile(name, [0.25, 0.5, 0.75]).alias(name) for name in _BANDS))
    )
    bounds = {
        column: bound
        for name, columns in _BANDS.items()
        for column, bound in zip(columns, _band_bounds(name, rules))
    }
    return quartiles.withColumns(bounds | {"word_lowest": lit(0.0)}).drop(*_BANDS)


def _band_bounds(name: str, rules: QualityRules) -> tuple[Column, Column]:
    """Return the lower and upper perplexity bounds from the log quartiles in column ``name``."""
    q1, median, q3 = (col(name)[index] for index in range(3))
    upper_ratios = {
        "perplexity": rules.least_upper_ratio,
        "word_perplexity": rules.least_word_ratio,
    }
    margin = rules.reach * (q3 - q1)
    return (
        least(exp(q1 - margin), exp(median) / rules.least_ratio),
        greatest(
            exp(q3 + margin), exp(median) * upper_ratios.get(name, rules.least_ratio)
        ),
    )


def _compute_batch_metrics(
    of_words: WordModel,
    crowds: HashLookup,
    arrays: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    scorer = KneserNeyScorer(of_words.order, **arrays.value)
    for block in iter_blocks(batches):
        language = block["language"].as_py()
        words = get_block_words(block)
        data, offsets = utf8_bytes(words.distinct)
        symbol_counts = segment_sums(np.isin(data, list(SYMBOLS)), offsets)
        word_lengths = pc.utf8_length(words.distinct).to_numpy()
        yield pa.record_batch(
            {
                **{name: block[name].values for name in ROW_KEY},
                "language": np.full(len(words.lengths), language),
                "family": compute_cluster_weights(crowds, block)[1],
                "n_words": words.lengths,
                "word_chars": segment_sums(word_lengths[words.ids], words.offsets),
                "n_symbols": segment_sums(symbol_counts[words.ids], words.offsets),
                "n_dup_lines": block["n_dup_lines"].values,
                "n_repeat_words": np.concatenate(
                    list(map(_count_repeated_words, words.parts()))
                ),
                "perplexity": scorer.perplexities(language, words),
                "spelling_perplexity": scorer.spelling_perplexities(words),
                "word_perplexity": of_words.perplexities(block),
            }
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, group_ids = words.runs_of_three()
    for offset in range(3):
        group_ids, _ = pd.factorize(group_ids << 32 | words.ids[starts + offset])
        repeated = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
        starts = starts[repeated]
        group_ids = group_ids[repeated]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(3):
        is_covered[starts + offset] = True
    return segment_sums(is_covered, words.offsets)
