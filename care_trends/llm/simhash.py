"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints within a given Hamming distance share a bit-flipped variant halfway between them.
Each distinct fingerprint is exploded into all variants within half that distance, so one shuffle on
the variant co-locates every close pair. Fingerprints are deduplicated first, which bounds skew: a
variant has at most as many rows as a fingerprint has variants (65 for a distance of 2).
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from care_trends.llm.arrays import sliced_udf
from care_trends.llm.frames import (
    ROW_KEY,
    join_documents,
    row_key,
    stored,
    unique_column_name,
    sanitise_text,
)
from care_trends.operators.joins import lookup_join
from care_trends.operators.lineage import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_CHUNK_SIZE = 32_768


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint with the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` forms a single shingle; a null text or one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return sliced_udf(partial(_compute_fingerprints, shingle_words), "long")(
        sanitise_text(text)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (``node``, ``other``) connecting distinct fingerprints that are close.

    Fingerprints that share a variant are linked to the one nearest that variant, not pairwise. This
    preserves connectivity: at a close pair's midpoint variant, the nearest fingerprint is within
    ``max_distance`` of both.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "max_distance must be from 0 to 4; beyond, a ball has 43,745 variants"
        )
    window = Window.partitionBy("variant").orderBy(
        expr("bit_count(node ^ variant)"), "node"
    )
    return (
        fingerprints.select(
            "fingerprint",
            explode(_bit_flip_masks((max_distance + 1) // 2)).alias("flip"),
        )
        .selectExpr("fingerprint AS node", "fingerprint ^ flip AS variant")
        .select("node", first("node").over(window).alias("other"))
        .filter("node <> other")
        .distinct()
        .filter(expr("bit_count(node ^ other)") <= max_distance)
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the lowest id in its component.

    Texts with no words are grouped like any others. Null ids sort last, so one is chosen only if
    the group has no other id. ``is_first`` flags the group's canonical document, including its
    duplicate rows.
    """
    hashed = stored(
        docs.select(*row_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)
    fingerprints = stored(
        hashed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    )
    # Most documents have no duplicates. They form singleton groups and need no label below.
    members = stored(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("leader"))
    labels = stored(
        lookup_join(members, canonical_docs, ["component"]).select(
            "fingerprint", "leader"
        )
    )
    canonical_key = coalesce("leader", sort_key)
    return lookup_join(hashed, labels, ["fingerprint"], "left").select(
        *ROW_KEY,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated too. Only those rows need an extra shuffle.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    duplicate_keys = stored(
        groups.groupBy(*ROW_KEY, "is_first").count().filter("count > 1 OR NOT is_first")
    )
    unique_docs = join_documents(docs, duplicate_keys.select(*ROW_KEY), "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("is_first").select(*ROW_KEY)
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "turn")
    row_hash = xxhash64(to_json(struct("*")))
    return unique_docs.union(
        join_documents(docs, repeated_canonical_keys, "left_semi")
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*row_key()).orderBy(row_hash)),
        )
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def _bit_flip_masks(radius: int) -> Column:
    """Return an array literal of all 64-bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits for n in range(radius + 1) for bits in combinations(range(64), n)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    return lit(masks.view(np.int64))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    values = texts.cast(pa.large_binary()).to_pylist()
    bits = [_majority_bits(text.lower().split(), shingle_words) for text in values]
    return pa.array(np.packbits(bits).view(np.int64))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_CHUNK_SIZE), np.uint64)):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return votes > 0
