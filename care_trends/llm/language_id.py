"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks a text's most frequent character n-grams of length one to three. Words are
lowercased and padded with a space on each side, and ties are broken by code point. A document is
assigned the language whose profile has the smallest out-of-place distance to its own; a missing
n-gram incurs a penalty equal to the profile size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    least,
    length,
    lit,
    log2,
    max_by,
    percentile,
    regexp_replace,
    row_number,
    struct,
    when,
)

from care_trends.llm.arrays import (
    code_points,
    lengths_to_offsets,
    slice_batches,
    sliced_udf,
    make_struct_array,
)
from care_trends.llm.frames import (
    evaluate_once,
    validate_language_count,
    stored,
    unique_column_name,
    sanitise_text,
)

UNDETERMINED = "und"
PROFILE_SIZE = 400

# A text scoring below this has almost no overlap with any language profile.
MIN_SCORE = 0.2

# A score is an outlier for a language if it is more than this many interquartile ranges below the
# language's lower quartile, and also below this fraction of its median.
SCORE_IQR_MULTIPLIER = 3.0
MEDIAN_SCORE_RATIO = 0.75

_N_LENGTH_BUCKETS = 32

_SPACE = ord(" ")
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """All profiles as parallel arrays sorted by n-gram, with up to ``size`` entries per language."""

    size: int
    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Return the closest language as ``lang_pred``, with its ``score``. Ties are broken by name.

        The score is 1 for identical profiles and 0 for disjoint ones. Null texts and texts without
        letters get ``und`` with a score of 0, as do all texts if no profiles were fitted.
        """
        return sliced_udf(self._identify, "lang_pred string, score double")(
            sanitise_text(text)
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        ngrams, offsets = _extract_ngrams(texts)
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for row, (start, end) in enumerate(pairwise(offsets)):
            unique_ngrams, counts = _count_unique_ngrams(ngrams[start:end])
            if len(unique_ngrams) and self.languages:
                similarity = self._likeness(
                    unique_ngrams[np.argsort(-counts, stable=True)[: self.size]]
                )
                predictions[row], scores[row] = (
                    self.languages[similarity.argmax()],
                    similarity.max(),
                )
        return make_struct_array(lang_pred=pa.array(predictions), score=scores)

    def _likeness(self, profile: np.ndarray) -> np.ndarray:
        """Return the similarity to each language: 1 minus the normalised out-of-place distance."""
        starts = np.searchsorted(self.grams, profile, "left")
        n_matches = np.searchsorted(self.grams, profile, "right") - starts
        text_ranks = np.repeat(np.arange(len(profile)), n_matches)
        match_indices = (starts - lengths_to_offsets(n_matches)[:-1])[
            text_ranks
        ] + np.arange(len(text_ranks))
        match_scores = self.size - np.abs(self.ranks[match_indices] - text_ranks)
        totals = np.bincount(
            self.owners[match_indices], match_scores, len(self.languages)
        )
        return totals / (self.size * len(profile))


def fit_language_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Fit one profile per language from the n-gram counts of all documents with a ``lang``."""
    validate_language_count(docs)
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitise_text().alias("text")
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    entries = (
        labelled.mapInArrow(_count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", "gram", row_number().over(rank_window).alias("rank"))
        .filter(col("rank") <= size)
        .toArrow()
        .sort_by("gram")
    )
    languages = entries["lang"].unique().sort()
    language_ids = pc.index_in(entries["lang"], languages).to_numpy()
    ngrams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(size, languages.to_pylist(), ngrams, language_ids, ranks)


def filter_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Fit profiles on the labelled documents and drop documents that match none of them.

    A document with a null ``lang`` must also meet the predicted language's score threshold for its
    length, and its ``lang`` is then filled with the prediction; all other values are unchanged. If
    no profiles can be fitted, only texts without letters are dropped.
    """
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "prediction")
    bounds_col = unique_column_name(docs, "bounds")
    lang_pred = col(pred_col)["lang_pred"]
    score = col(pred_col)["score"]
    bounds = col(bounds_col)
    scored = docs.withColumn(pred_col, evaluate_once(profiles.identify()))
    scored = scored.filter((score > 0) & (score >= min_score))
    if not docs.filter(col("lang").isNull()).isEmpty():
        bounds_df = stored(
            _compute_score_thresholds(docs, profiles).select(
                struct("*").alias(bounds_col)
            )
        )
        threshold = coalesce(bounds["least"][_length_bucket()], lit(min_score))
        scored = scored.join(broadcast(bounds_df), lang_pred == bounds["lang"], "left")
        scored = scored.filter(col("lang").isNotNull() | (score >= threshold))
    return scored.withColumn("lang", coalesce("lang", lang_pred)).drop(
        pred_col, bounds_col
    )


def _length_bucket() -> Column:
    """Bucket texts by the base-2 logarithm of their letter count."""
    return log2(length(regexp_replace(sanitise_text(), r"\P{L}+", "")) + 1).cast("int")


def _compute_score_thresholds(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Compute each language's minimum score (``least``) per length bucket from its labelled texts.

    Scores increase with length, so an empty bucket inherits the threshold of the nearest shorter
    non-empty bucket, or is null if there is none.
    """
    prediction = evaluate_once(profiles.identify()).alias("found")
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    threshold = least(
        q1 - SCORE_IQR_MULTIPLIER * (q3 - q1), MEDIAN_SCORE_RATIO * median
    )
    bucket = col("size")
    bucket_thresholds = (
        max_by(threshold, when(bucket <= n, bucket)) for n in range(_N_LENGTH_BUCKETS)
    )
    return (
        docs.filter(col("lang").isNotNull())
        .select("lang", _length_bucket().alias("size"), prediction)
        .filter("lang = found.lang_pred")
        .groupBy("lang", "size")
        .agg(
            percentile(F.round("found.score", 3), [0.25, 0.5, 0.75]).alias("quartiles")
        )
        .groupBy("lang")
        .agg(array(*bucket_thresholds).alias("least"))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for lang in batch["lang"].unique():
            ngrams, _ = _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            unique_ngrams, counts = _count_unique_ngrams(ngrams)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(unique_ngrams)),
                    "gram": unique_ngrams,
                    "n": counts,
                }
            )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-, 2- and 3-gram starting at each position (0 if none) and the text offsets.

    Each n-gram's code points are bit-packed into one integer, which preserves string sort order.
    """
    chars = _normalise_letters(code_points(" " + " ".join(texts.to_pylist()) + "  "))
    first = chars[:-2]
    second = chars[1:-1]
    third = chars[2:]
    first_is_letter = first != _SPACE
    second_is_letter = second != _SPACE
    ngrams = np.empty((len(first), 3), np.int64)
    packed = first.astype(np.int64) << 2 * _CODE_POINT_BITS
    np.multiply(packed, first_is_letter, out=ngrams[:, 0])
    packed |= second.astype(np.int64) << _CODE_POINT_BITS
    np.multiply(packed, first_is_letter | second_is_letter, out=ngrams[:, 1])
    packed |= third
    np.multiply(packed, second_is_letter, out=ngrams[:, 2])
    return ngrams, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)


def _normalise_letters(chars: np.ndarray) -> np.ndarray:
    """Lowercase letters and replace all other code points with a space."""
    unique_chars = np.flatnonzero(np.bincount(chars))
    lookup = np.zeros(unique_chars[-1] + 1, np.int32)
    lookup[unique_chars] = [
        ord(c.lower()[0]) if c.isalpha() else _SPACE for c in map(chr, unique_chars)
    ]
    return lookup[chars]


def _count_unique_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
    return unique_ngrams[unique_ngrams > 0], counts[unique_ngrams > 0]
