"""Downweighting of large duplicate clusters, so they don't dominate per-language statistics.

A model would otherwise memorise a heavily duplicated text and score it as too predictable to be
prose. Texts that share a MinHash value form a cluster (the ``family`` column), which exact
duplicates always do and near-duplicates usually do. Every document is counted, but a cluster's
total weight is capped at 0.1% of its language's documents, or one document if that is greater.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, explode

from care_trends.llm.arrays import (
    HashLookup,
    Words,
    combine,
    lookup_hashes,
    build_hash_lookup,
    mix,
)
from care_trends.llm.frames import stored
from care_trends.llm.text_blocks import (
    Block,
    iter_blocks,
    get_block_array,
    get_block_words,
)
from care_trends.operators.joins import lookup_join

SHARES_PER_LANGUAGE = 1000

# A near-duplicate goes undetected only if its edits change every one of these MinHash values.
_MIN_HASHES = 3

# The arrays returned by :func:`describe_families`. Blocks must include them to be weighted.
CLUSTER_ARRAYS = ("families", "signatures")


class WeightedTexts(NamedTuple):
    """Texts in a single language, with one weight per text."""

    language: int
    words: Words
    weights: np.ndarray


def describe_families(
    language: int, _: pa.Array, words: Words
) -> dict[str, np.ndarray]:
    """Compute each text's cluster ids (``families``) and their combined hash (``signatures``).

    Texts that share all their clusters, such as exact duplicates, have equal signatures.
    """
    minhashes = np.hstack(
        [_compute_minhashes(words.distinct_hashes, part) for part in words.parts()]
    )
    cluster_ids = combine(
        combine(np.array([language]), np.arange(_MIN_HASHES))[:, None], minhashes
    )
    signatures = reduce(combine, cluster_ids)
    return {
        "families": cluster_ids.ravel().view(np.int64),
        "signatures": signatures.view(np.int64),
    }


def find_oversized_clusters(blocks: DataFrame) -> HashLookup:
    """Return the per-member weight of each cluster above the cap (under 3,000 per language)."""
    sizes = stored(
        blocks.select("language", explode("families").alias("family"))
        .groupBy("language", "family")
        .agg(count("*").alias("size"))
    )
    weight_cap = ceil(F.sum("size") / (_MIN_HASHES * SHARES_PER_LANGUAGE)).alias(
        "share"
    )
    oversized = (
        lookup_join(sizes, sizes.groupBy("language").agg(weight_cap), ["language"])
        .filter("size > share")
        .selectExpr("family", "share / size AS weight")
        .toArrow()
    )
    return build_hash_lookup(
        oversized["family"].to_numpy().view(np.uint64), oversized["weight"].to_numpy()
    )


def compute_cluster_weights(
    weight_lookup: HashLookup, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's weight and the id of its largest (lowest-weight) cluster."""
    cluster_ids = get_block_array(block, "families").reshape(_MIN_HASHES, -1)
    weights = lookup_hashes(weight_lookup, cluster_ids.view(np.uint64), 1.0)
    return weights.min(axis=0), weights.argmin(axis=0).choose(cluster_ids)


def iter_weighted_texts(
    weight_lookup: HashLookup, batches: Iterator[pa.RecordBatch]
) -> Iterator[WeightedTexts]:
    for block in iter_blocks(batches):
        weights, _ = compute_cluster_weights(weight_lookup, block)
        yield WeightedTexts(block["language"].as_py(), get_block_words(block), weights)


def _compute_minhashes(distinct_hashes: np.ndarray, words: Words) -> np.ndarray:
    """Compute MinHash values over word trigrams, one per hash function and text."""
    starts, text_indices = words.runs_of_three()
    word_hashes = distinct_hashes.take(words.ids)
    hashes = reduce(combine, (word_hashes[starts + offset] for offset in range(3)))
    minhashes = np.full(
        (_MIN_HASHES, len(words.lengths)), np.iinfo(np.uint64).max, np.uint64
    )
    for row in minhashes:
        np.minimum.at(row, text_indices, hashes := mix(hashes))
    return minhashes
