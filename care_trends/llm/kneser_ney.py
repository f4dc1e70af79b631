"""Interpolated, modified Kneser-Ney word-shape and character models (Chen and Goodman, 1998).

Each language has a word-shape model, in which function words (the most frequent short words) have
their own tokens and every other word is mapped to its shape. It therefore scores a text's structure
rather than its topic. A character model scores the spelling within words. It is shared by all
languages, so that quoted or mislabelled text isn't mistaken for gibberish. The words themselves are
scored by :mod:`care_trends.llm.word_model`, which has an unbounded vocabulary.

Spark counts every n-gram of every document without pruning. With 128 tokens, a model still has at
most ``128 ** order`` n-grams, regardless of corpus size. Tasks hold the models as sorted hash
arrays and query them by binary search.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from care_trends.llm.arrays import (
    HashLookup,
    Words,
    combine,
    lookup_hashes,
    build_hash_lookup,
    hash_texts,
    lengths_to_offsets,
    segment_sums,
    unique_hashes,
)
from care_trends.llm.crowds import (
    CLUSTER_ARRAYS,
    describe_families,
    find_oversized_clusters,
    iter_weighted_texts,
)
from care_trends.llm.frames import stored
from care_trends.llm.letters import encode_characters
from care_trends.llm.text_blocks import TextBlocks
from care_trends.llm.word_shapes import N_SHAPES, word_shapes
from care_trends.operators.joins import lookup_join

# N-grams are base-N_TOKENS integers. Token 0 pads the start of a sequence and marks its end.
N_TOKENS = 128
BOUNDARY = 0
N_FUNCTION_WORDS = N_TOKENS - N_SHAPES - 1
FUNCTION_WORD_LETTERS = 5

# Sentinel language id under which the character model is stored alongside the word-shape models.
CHAR_MODEL_KEY = -1

# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def validate_order(order: int) -> None:
    if not 1 <= order <= 3:
        raise ValueError("order must be 1, 2 or 3, which bounds the size of a model")


@dataclass(frozen=True)
class KneserNeyModel:
    """The fitted models, stored as DataFrames.

    ``vocabulary`` maps each ``language`` and ``word`` to a ``token``. ``grams`` holds the
    discounted probability (``share``) of each ``gram`` of each ``order``, and the ``backoff``
    weight of its context. ``crowds`` is the oversized-cluster lookup used to weight the documents.
    """

    order: int
    crowds: HashLookup
    vocabulary: DataFrame
    grams: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 3) -> "KneserNeyModel":
        validate_order(order)
        with closing(TextBlocks(docs, CLUSTER_ARRAYS, describe_families)) as blocks:
            return cls.fit_blocks(blocks, find_oversized_clusters(blocks.frame), order)

    @classmethod
    def fit_blocks(
        cls, blocks: TextBlocks, crowds: HashLookup, order: int
    ) -> "KneserNeyModel":
        validate_order(order)
        texts = blocks.frame.select(
            "language", "lengths", "tokens", "vocabulary", "families"
        )
        vocabulary = stored(_select_function_words(texts, crowds))
        count_ngrams = partial(
            _count_ngrams, order, _build_vocabulary_lookup(vocabulary), crowds
        )
        weighted_counts = texts.mapInArrow(
            count_ngrams, "language long, gram int, n double"
        )
        counts = stored(
            _add_lower_orders(stored(_sum_weighted_counts(weighted_counts)), order)
        )
        return cls(order, crowds, vocabulary, stored(_apply_discounts(counts)))

    def portions(self, max_ngrams: int) -> list[list[int]]:
        """Group languages so each group has at most ``max_ngrams`` n-grams or a single language."""
        groups, group_size = [[]], 0
        shape_ngrams = self.grams.where(col("language") != CHAR_MODEL_KEY)
        for language, n_ngrams in sorted(
            shape_ngrams.groupBy("language").count().collect()
        ):
            if groups[-1] and group_size + n_ngrams > max_ngrams:
                groups, group_size = [*groups, []], 0
            groups[-1].append(language)
            group_size += n_ngrams
        return groups

    def arrays(self, languages: list[int]) -> dict[str, HashLookup]:
        """Collect the sorted hash arrays for :class:`KneserNeyScorer` (at most 26 MB per model)."""
        ngrams = self.grams.where(
            col("language").isin(CHAR_MODEL_KEY, *languages)
        ).toArrow()
        language, order, ngram = (
            ngrams[key].to_numpy() for key in ("language", "order", "gram")
        )
        context_hashes = _hash_ngrams(language, order, ngram // N_TOKENS)
        return {
            "vocabulary": _build_vocabulary_lookup(self.vocabulary),
            "shares": build_hash_lookup(
                _hash_ngrams(language, order, ngram), ngrams["share"].to_numpy()
            ),
            "backoffs": build_hash_lookup(context_hashes, ngrams["backoff"].to_numpy()),
        }


@dataclass(frozen=True)
class KneserNeyScorer:
    """Scores texts within a task, using in-memory copies of the models."""

    order: int
    vocabulary: HashLookup
    shares: HashLookup
    backoffs: HashLookup

    def probabilities(self, language: int, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last token | context) for each n-gram, interpolated from a uniform base."""
        languages = np.array([language])
        probability = np.full(len(ngrams), 1 / N_TOKENS)
        for order in range(1, self.order + 1):
            suffix = ngrams % N_TOKENS**order
            discounted_prob = _lookup_ngrams(self.shares, languages, order, suffix, 0)
            backoff = _lookup_ngrams(
                self.backoffs, languages, order, suffix // N_TOKENS, 1
            )
            probability = discounted_prob + backoff * probability
        return probability

    def perplexities(self, language: int, words: Words) -> np.ndarray:
        """Return each text's per-token perplexity, including the end token."""
        ngrams, lengths = _word_ngrams(self.order, self.vocabulary, language, words)
        return np.exp(self._surprises(language, ngrams, lengths) / lengths)

    def spelling_perplexities(self, words: Words) -> np.ndarray:
        """Return each text's per-character perplexity, including word ends; 1 if it has no words."""
        ngrams, lengths = _char_ngrams(self.order, words.distinct)
        word_nll = self._surprises(CHAR_MODEL_KEY, ngrams, lengths)[words.ids]
        text_nll = np.bincount(words.owners, word_nll, len(words.lengths))
        return np.exp(
            text_nll / np.maximum(segment_sums(lengths[words.ids], words.offsets), 1)
        )

    def _surprises(
        self, language: int, ngrams: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the negative log-likelihood of each sequence delimited by ``lengths``."""
        ids, unique_ngrams = pd.factorize(ngrams)
        ngram_nll = -np.log(self.probabilities(language, unique_ngrams))[ids]
        return np.add.reduceat(ngram_nll, lengths_to_offsets(lengths)[:-1])


def _sum_weighted_counts(weighted_counts: DataFrame) -> DataFrame:
    """Sum weighted counts and round up, with a tolerance so summation order doesn't matter."""
    keys = weighted_counts.drop("n").columns
    return weighted_counts.groupBy(*keys).agg(
        expr("greatest(ceil(sum(n) - 1e-4), 1) AS n")
    )


def _select_function_words(texts: DataFrame, crowds: HashLookup) -> DataFrame:
    count_words = partial(_count_short_words, crowds)
    rank = row_number().over(Window.partitionBy("language").orderBy(desc("n"), "word"))
    return (
        _sum_weighted_counts(
            texts.mapInArrow(count_words, "language long, word string, n double")
        )
        .withColumn("rank", rank)
        .where(col("rank") <= N_FUNCTION_WORDS)
        .select("language", "word", (col("rank") + N_SHAPES).alias("token"))
    )


def _add_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add continuation counts for lower orders: the number of distinct tokens before an n-gram."""
    levels = [counts.withColumn("order", lit(order))]
    for lower_order in range(order - 1, 0, -1):
        suffix = (col("gram") % N_TOKENS**lower_order).alias("gram")
        continuation_counts = (
            levels[-1].groupBy("language", suffix).agg(count("*").alias("n"))
        )
        levels.append(continuation_counts.withColumn("order", lit(lower_order)))
    return reduce(DataFrame.unionByName, levels)


def _apply_discounts(counts: DataFrame) -> DataFrame:
    count_of_counts = {k: count_if(col("n") == k) for k in range(1, 5)}
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def estimate_discount(k: int, fallback: float) -> Column:
        estimate = k - (k + 1) * ratio * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)

    discounts = counts.groupBy("language", "order").agg(
        *(
            estimate_discount(n, value).alias(f"d{n}")
            for n, value in enumerate(FALLBACK_DISCOUNTS, start=1)
        )
    )
    discount = expr("CASE n WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END")
    context_window = Window.partitionBy(
        "language", "order", expr(f"gram DIV {N_TOKENS}")
    )
    context_total = F.sum("n").over(context_window)
    return lookup_join(counts, discounts, ["language", "order"]).select(
        "language",
        col("order").cast("byte"),
        col("gram").cast("int"),
        ((col("n") - discount) / context_total).cast("float").alias("share"),
        (F.sum(discount).over(context_window) / context_total)
        .cast("float")
        .alias("backoff"),
    )


def _count_short_words(
    crowds: HashLookup, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language, words, weights in iter_weighted_texts(crowds, batches):
        unique_words = words.distinct
        counts = np.bincount(words.ids, weights[words.owners])
        columns = {
            "language": np.full(len(counts), language),
            "word": unique_words,
            "n": counts.astype(float),
        }
        is_short = pc.less_equal(pc.utf8_length(unique_words), FUNCTION_WORD_LETTERS)
        yield pa.record_batch(columns).filter(
            pc.and_(is_short, pc.utf8_is_alpha(unique_words))
        )


def _count_ngrams(
    order: int,
    vocabulary: HashLookup,
    crowds: HashLookup,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for language, words, weights in iter_weighted_texts(crowds, batches):
        yield _aggregate_ngram_counts(
            language, *_word_ngrams(order, vocabulary, language, words), weights
        )
        word_weights = np.bincount(words.ids, weights[words.owners])
        yield _aggregate_ngram_counts(
            CHAR_MODEL_KEY, *_char_ngrams(order, words.distinct), word_weights
        )


def _aggregate_ngram_counts(
    language: int, ngrams: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    """Count each distinct n-gram, weighting every occurrence by the weight of its sequence."""
    ids, unique_ngrams = pd.factorize(ngrams)
    counts = np.bincount(ids, np.repeat(weights, lengths)).astype(float)
    return pa.record_batch(
        {"language": np.full(len(counts), language), "gram": unique_ngrams, "n": counts}
    )


def _word_ngrams(
    order: int, vocabulary: HashLookup, language: int, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    word_tokens = (1 + word_shapes(words.distinct)).astype(np.int32)
    is_short = pc.utf8_length(words.distinct).to_numpy() <= FUNCTION_WORD_LETTERS
    hashes = combine(np.array([language]), hash_texts(words.distinct.filter(is_short)))
    word_tokens[is_short] = lookup_hashes(vocabulary, hashes, word_tokens[is_short])
    return _extract_ngrams(order, word_tokens[words.ids], words.lengths)


def _char_ngrams(order: int, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return _extract_ngrams(
        order,
        1 + encode_characters(words, N_TOKENS - 1),
        pc.utf8_length(words).to_numpy(),
    )


def _extract_ngrams(
    order: int, tokens: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token or end marker, and the n-gram count per sequence."""
    ngrams = tokens = np.insert(tokens, np.cumsum(lengths), BOUNDARY)
    for _ in range(order - 1):
        contexts = np.roll(np.where(tokens == BOUNDARY, BOUNDARY, ngrams), 1)
        ngrams = contexts * N_TOKENS + tokens
    return ngrams, lengths + 1


def _build_vocabulary_lookup(vocabulary: DataFrame) -> HashLookup:
    words = vocabulary.select("language", xxhash64("word"), "token").toArrow()
    language, word_hash, token = (column.to_numpy() for column in words.columns)
    return build_hash_lookup(combine(language, word_hash), token)


def _lookup_ngrams(
    lookup: HashLookup,
    languages: np.ndarray,
    order: int,
    ngrams: np.ndarray,
    default: float,
) -> np.ndarray:
    """Look up each n-gram's value. Deduplicating and sorting the hashes first is much faster."""
    hashes, _, inverse = unique_hashes(_hash_ngrams(languages, order, ngrams))
    return lookup_hashes(lookup, hashes, default).take(inverse)


def _hash_ngrams(
    languages: np.ndarray, order: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    return combine(languages, ngrams * 4 + order)
