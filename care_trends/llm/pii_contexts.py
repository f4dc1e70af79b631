"""Corpus scans that extract PII mentions and the lexical patterns around them."""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftrightunsigned
from pyspark.sql.pandas.types import from_arrow_schema

from care_trends.llm.arrays import (
    WORD_SLICE_BYTES,
    Words,
    hash_texts,
    mix,
    slice_batches,
)
from care_trends.llm.frames import row_key, stored, sanitise_text
from care_trends.llm.pii_rules import PREFILTER_PATTERN, Span, mentions

# Offsets of a pattern's context words relative to its slot: negative before, positive after.
TEMPLATES = ((-1,), (-2, -1), (-1, 1), (1, 2))

_REACH = max(abs(step) for template in TEMPLATES for step in template)
_FILTER_BITS = 26
_LABEL_LETTERS = 30

MENTIONS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.int64(),
        "patterns": pa.list_(pa.struct({"pattern": pa.int64(), "label": pa.string()})),
    }
)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate mention, with the ``patterns`` whose slot it fills.

    ``instance`` is the ``xxhash64`` of the mention's ASCII-lowercased text.
    """
    texts = docs.select(*row_key(), sanitise_text().alias("text"))
    return texts.mapInArrow(_find_mentions_in_batches, from_arrow_schema(MENTIONS))


def count_slots(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count each ``pattern``'s corpus occurrences, with any word in its slot, as ``n_slots``.

    Tasks prefilter contexts with a fixed-size 8 MB broadcast bitmap of the patterns. A join then
    removes the false positives, so the counts are exact.
    """
    bitmap = build_bitmap_filter(patterns.select("pattern"))
    counts = stored(
        docs.select(sanitise_text().alias("text"))
        .mapInArrow(partial(_count_slots_in_batches, bitmap), "pattern long, n long")
        .groupBy("pattern")
        .agg(F.sum("n").alias("n_slots"))
        .join(patterns, "pattern", "right")
    )
    bitmap.unpersist()
    return counts


def build_bitmap_filter(hashes: DataFrame) -> Broadcast:
    """Broadcast a bitmap filter of a hash column, with no false negatives and few false positives."""
    bit = shiftrightunsigned("hash", 64 - _FILTER_BITS)
    bitmap_words = (
        hashes.toDF("hash")
        .select(bit.alias("bit"))
        .groupBy(expr("bit DIV 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**_FILTER_BITS // 64, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def in_bitmap(bitmap: Broadcast, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes >> (64 - _FILTER_BITS)).view(np.int64)
    return bitmap.value[bit >> 3] >> (bit & 7) & 1 == 1


def iter_slot_patterns(words: Words) -> Iterator[np.ndarray]:
    """Yield one array per template, holding the hash of the pattern around each word."""
    padded = np.insert(
        words.distinct_hashes[words.ids], np.repeat(words.offsets, _REACH), 0
    )
    slots = np.flatnonzero(padded)
    return (_pattern_hashes(padded, template, slots, slots) for template in TEMPLATES)


def _pattern_hashes(
    word_hashes: np.ndarray,
    template: tuple[int, ...],
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """Return each slot's pattern hash, or 0 if the pattern overlaps a text's zero padding."""
    hashes = np.full(len(first), TEMPLATES.index(template), np.uint64)
    in_bounds = np.ones(len(first), bool)
    for offset in template:
        context_hash = word_hashes[(first if offset < 0 else last) + offset]
        hashes = mix(hashes + context_hash)
        in_bounds &= context_hash != 0
    return hashes * in_bounds


def _find_mentions_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        filtered_docs = batch.filter(
            pc.match_substring_regex(batch["text"], PREFILTER_PATTERN)
        ).to_pylist()
        rows = [
            doc | mention
            for doc in filtered_docs
            for mention in _find_mentions_in_text(doc.pop("text"))
        ]
        yield pa.RecordBatch.from_pylist(rows, MENTIONS)


def _find_mentions_in_text(text: str) -> Iterator[dict]:
    return annotate_spans(text, mentions(text))


def annotate_spans(text: str, spans: list[Span]) -> Iterator[dict]:
    """Yield each span as a dict with its ``instance`` hash and context ``patterns`` added."""
    if not spans:
        return
    lower_text = text.encode().lower().decode()
    starts, words = zip(
        *((m.start(), m[0]) for m in re.finditer(r"\S+", lower_text, re.ASCII))
    )
    padded = np.pad(hash_texts(pa.array(words)), _REACH)
    first = np.searchsorted(starts, [span.start for span in spans], "right") - 1
    last = np.searchsorted(starts, [span.end for span in spans], "left") - 1
    hashes = [
        _pattern_hashes(padded, t, first + _REACH, last + _REACH) for t in TEMPLATES
    ]
    instances = hash_texts(
        pa.array([lower_text[span.start : span.end] for span in spans])
    )

    def format_label(template: tuple[int, ...], row: int) -> str:
        before = (words[first[row] + offset] for offset in template if offset < 0)
        after = (words[last[row] + offset] for offset in template if offset > 0)
        return " ".join(word[:_LABEL_LETTERS] for word in (*before, "_", *after))

    for row, keys in enumerate(np.transpose(hashes).astype(np.int64).tolist()):
        patterns = [
            (key, format_label(template, row))
            for key, template in zip(keys, TEMPLATES)
            if key
        ]
        instance = instances[row].astype(np.int64)
        yield spans[row]._asdict() | {"instance": instance, "patterns": patterns}


def _count_slots_in_batches(
    bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, WORD_SLICE_BYTES):
        words = Words.of(pc.ascii_lower(batch["text"]))
        for hashes in iter_slot_patterns(words):
            patterns, counts = np.unique(
                hashes[in_bitmap(bitmap, hashes)], return_counts=True
            )
            yield pa.record_batch({"pattern": patterns.view(np.int64), "n": counts})
