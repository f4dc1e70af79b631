"""Detection of identifiers that the regex rules miss, by pattern slot or by known value."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, regexp_extract, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from care_trends.llm.arrays import (
    WORD_SLICE_BYTES,
    Words,
    hash_texts,
    lengths_to_offsets,
    segment_sums,
    slice_batches,
    sliced_udf,
)
from care_trends.llm.frames import row_key, stored, sanitise_text
from care_trends.llm.pii_contexts import (
    MENTIONS,
    build_bitmap_filter,
    annotate_spans,
    in_bitmap,
    iter_slot_patterns,
)
from care_trends.llm.pii_rules import Span, mentions
from care_trends.operators.joins import lookup_join

_TOKEN = re.compile(r"\w+|[^\w\s]")
_INSIDE_WORD = re.compile(r"(?<=\w)\w")
_FIRST_WORD = r"^[^ \t-\r]*"
_BARE_WORD = re.compile(r"@?\w(?:.*\w)?")


def find_slot_values(
    docs: DataFrame, patterns: DataFrame, min_share: float
) -> DataFrame:
    """Return each ``value`` that fills a slot of ``patterns`` and is not a seed or candidate there.

    Values with less than ``min_share`` of their occurrences in those slots are excluded as
    ordinary words.
    """
    schema = "value string, patterns array<long>, n long"
    slots = _scan_with_bitmap(
        docs, patterns.select("pattern"), _find_slot_values_in_batches, schema
    )
    exploded = slots.withColumn("pattern", explode("patterns"))
    slot_values = stored(
        lookup_join(exploded, patterns.select("pattern"), ["pattern"])
        .groupBy("value", "patterns", "pattern")
        .agg(F.sum("n").alias("n"))
        .dropDuplicates(["value", "patterns"])
        .groupBy("value")
        .agg(F.sum("n").alias("n_in_slots"))
    )
    if slot_values.isEmpty():
        return slot_values.select("value")
    counts = _scan_with_bitmap(
        docs,
        slot_values.select(xxhash64("value")),
        _count_words_in_batches,
        "value string, n long",
    )
    totals = (
        counts.groupBy("value").agg(F.sum("n").alias("n")).join(slot_values, "value")
    )
    return totals.where(col("n_in_slots") >= min_share * col("n")).select("value")


def find_value_mentions(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Find additional whole-word mentions of each ``value``, which must be ASCII-lowercased."""
    first_words = values.select(regexp_extract("value", _FIRST_WORD, 0).alias("value"))
    first_token_bitmap = build_bitmap_filter(
        values.select(xxhash64(sliced_udf(_first_tokens, "string")("value")))
    )
    scan_fn = partial(
        _find_values_in_batches,
        _collect_distinct_lengths(values),
        _collect_distinct_lengths(first_words),
        first_token_bitmap,
    )
    hashes = values.union(first_words).select(xxhash64("value"))
    matches = _scan_with_bitmap(docs, hashes, scan_fn, from_arrow_schema(MENTIONS))
    first_token_bitmap.unpersist()
    return matches


def _scan_with_bitmap(docs: DataFrame, hashes: DataFrame, scan_fn, schema) -> DataFrame:
    """Scan all texts with a bitmap of ``hashes``. Callers must join to remove false positives."""
    bitmap = build_bitmap_filter(hashes)
    texts = docs.select(*row_key(), sanitise_text().alias("text"))
    matches = stored(texts.mapInArrow(partial(scan_fn, bitmap), schema))
    bitmap.unpersist()
    return matches


def _collect_distinct_lengths(values: DataFrame) -> list[int]:
    return [n for (n,) in values.select(F.length("value")).distinct().collect()]


def _strip_punctuation(word: str) -> str:
    match = _BARE_WORD.search(word)
    return match[0] if match else ""


def _first_tokens(values: pa.Array) -> pa.Array:
    return pa.array(
        ["".join(_TOKEN.findall(text)[:1]) for text in values.to_pylist()], pa.string()
    )


def _texts_in_bitmap(bitmap: Broadcast, texts: list[str]) -> np.ndarray:
    return in_bitmap(bitmap, hash_texts(pa.array(texts, pa.string())))


def _find_slot_values_in_batches(
    bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, WORD_SLICE_BYTES):
        words = Words.of(pc.ascii_lower(batch["text"]))
        hashes = np.array(
            [keys * in_bitmap(bitmap, keys) for keys in iter_slot_patterns(words)]
        )
        is_slot, rows = hashes.any(axis=0), []
        for doc_index in np.flatnonzero(segment_sums(is_slot, words.offsets)):
            text = batch["text"][doc_index].as_py()
            mention_mask = np.zeros(len(text), bool)
            for _, start, end in mentions(text):
                mention_mask[start:end] = True
            word_matches = re.finditer(r"\S+", text.encode().lower().decode(), re.ASCII)
            for word_index, word in enumerate(word_matches, words.offsets[doc_index]):
                if (
                    is_slot[word_index]
                    and not mention_mask[slice(*word.span())].any()
                    and _strip_punctuation(word[0])
                ):
                    keys = [
                        key
                        for key in hashes[:, word_index].astype(np.int64).tolist()
                        if key
                    ]
                    rows.append(
                        {"value": _strip_punctuation(word[0]), "patterns": keys, "n": 1}
                    )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _count_words_in_batches(
    bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, WORD_SLICE_BYTES):
        words = Words.of(pc.ascii_lower(batch["text"]))
        values = list(map(_strip_punctuation, words.distinct.to_pylist()))
        counts = {"value": pa.array(values, pa.string()), "n": np.bincount(words.ids)}
        yield pa.record_batch(counts).filter(_texts_in_bitmap(bitmap, values))


def _find_values_in_batches(
    lengths: list[int],
    first_word_lengths: list[int],
    openings: Broadcast,
    bitmap: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search only texts containing a value's full first word, since its first token may be common.

    ``openings`` is the bitmap filter of first tokens. ``bitmap`` holds the full values and their
    first words.
    """
    for batch in slice_batches(batches, WORD_SLICE_BYTES):
        words = Words.of(pc.ascii_lower(batch["text"]))
        start_tokens, has_start = _find_start_tokens(
            words.distinct, first_word_lengths, openings, bitmap
        )
        rows = []
        for doc in batch.filter(
            segment_sums(has_start[words.ids], words.offsets) > 0
        ).to_pylist():
            text = doc.pop("text")
            spans = _find_value_spans(text, start_tokens, lengths, bitmap)
            rows += [doc | mention for mention in annotate_spans(text, spans)]
        yield pa.RecordBatch.from_pylist(rows, MENTIONS)


def _find_start_tokens(
    words: pa.Array, lengths: list[int], openings: Broadcast, bitmap: Broadcast
) -> tuple[set[str], np.ndarray]:
    """Return the tokens that may start a value's first word, and a mask of ``words`` with one."""
    is_token = pc.ascii_is_alnum(words).to_numpy(zero_copy_only=False)
    has_start = np.zeros(len(words), bool)
    has_start[is_token] = in_bitmap(bitmap, hash_texts(words.filter(is_token)))
    start_tokens = set(words.filter(has_start).to_pylist())

    non_alnum_words = words.filter(~is_token)
    joined_text = " ".join(non_alnum_words.to_numpy(zero_copy_only=False))
    tokens = list(set(_TOKEN.findall(joined_text)))
    hits = _find_bitmap_spans(
        joined_text,
        set(compress(tokens, _texts_in_bitmap(openings, tokens))),
        lengths,
        bitmap,
    )
    word_offsets = lengths_to_offsets(pc.utf8_length(non_alnum_words).to_numpy() + 1)
    has_start[~is_token] = (
        np.diff(np.searchsorted([hit.start for hit in hits], word_offsets)) > 0
    )
    return (
        start_tokens | {_TOKEN.match(joined_text, hit.start)[0] for hit in hits},
        has_start,
    )


def _find_value_spans(
    text: str, start_tokens: set[str], lengths: list[int], bitmap: Broadcast
) -> list[Span]:
    """Return possible value spans, excluding existing candidates and spans covered by seeds."""
    spans = _find_bitmap_spans(
        text.encode().lower().decode(), start_tokens, lengths, bitmap
    )
    if not spans:
        return []
    existing = set(mentions(text))
    seed_mask = np.zeros(len(text), bool)
    for kind, start, end in existing:
        seed_mask[start:end] |= kind is not None
    return [
        span
        for span in spans
        if span not in existing and not seed_mask[span.start : span.end].all()
    ]


def _find_bitmap_spans(
    lower_text: str, start_tokens: set[str], lengths: list[int], bitmap: Broadcast
) -> list[Span]:
    """Return spans from a start token to a token boundary that match the bitmap, sorted by start."""
    spans = [
        Span(None, start, start + length)
        for start in (
            token.start()
            for token in _TOKEN.finditer(lower_text)
            if token[0] in start_tokens
        )
        for length in lengths
        if start + length <= len(lower_text)
        and not _INSIDE_WORD.match(lower_text, start + length)
    ]
    return list(
        compress(
            spans,
            _texts_in_bitmap(
                bitmap, [lower_text[start:end] for _, start, end in spans]
            ),
        )
    )
