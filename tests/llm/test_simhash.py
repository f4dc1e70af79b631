"""Test SimHash fingerprints against a reference, and grouping against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from care_trends.llm import queries
from care_trends.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from tests.llm.corpus import (
    documents,
    sort_rows,
    tokenize_lowercase,
    generate_text,
    write_table,
)
from tests.support import collect_sorted_rows


def reference_simhash(text):
    words = tokenize_lowercase(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def near_duplicate_components(nodes, max_distance):
    return connected_components(
        nodes,
        (
            p
            for p in combinations(set(nodes), 2)
            if hamming_distance(*p) <= max_distance
        ),
    )


def test_groups_match_all_pairs_reference(spark, rows, tmp_path):
    near_duplicate_rows = [
        (2000 + n, generate_text("drift", 2000 + 4 * n), "en") for n in range(40)
    ]
    corpus = rows + near_duplicate_rows
    fingerprints = [reference_simhash(text) for _, text, _ in corpus]
    components = near_duplicate_components(fingerprints, 2)
    assert any(hamming_distance(a, b) > 2 for a in fingerprints for b in components[a])

    def get_min_doc_id(fingerprint):
        ids = [
            row[0]
            for row, other in zip(corpus, fingerprints)
            if other in components[fingerprint]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (row[0], f"{fp:016x}", get_min_doc_id(fp))
        for row, fp in zip(corpus, fingerprints)
    ]
    groups_df = queries.simhash_groups(spark, write_table(tmp_path, corpus))
    assert collect_sorted_rows(groups_df) == sort_rows(expected)


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 4])
def test_edges_are_within_distance_limit_and_preserve_components(spark, limit):
    rng = random.Random(limit)
    bit_positions = [0, 63, *rng.sample(range(1, 63), 8 + 2 * limit)]
    fingerprints = {
        sum(1 << bit for bit in bit_positions if rng.random() < 0.4) for _ in range(120)
    }
    nodes = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    edges = collect_sorted_rows(
        find_near_duplicate_edges(
            spark.createDataFrame(nodes, "long").toDF("fingerprint"), limit
        )
    )
    assert all(0 < hamming_distance(*edge) <= limit for edge in edges) and len(
        set(edges)
    ) == len(edges)
    assert connected_components(nodes, edges) == near_duplicate_components(nodes, limit)
    assert bool(edges) == bool(limit)


def test_keeps_exactly_one_row_per_group(spark):
    duplicated_text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    null_id_text = generate_text(3, 80)
    expected = [
        (3, duplicated_text, "en"),
        (3, other_text, "en"),
        (7, None, None),
        (None, null_id_text, "en"),
    ]
    duplicates = [
        (n, duplicated_text.upper(), "en") for n in (None, *range(4, 200))
    ] + [(8, " ", None), *expected[1:]]
    docs = documents(spark, duplicates + expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "lang") == sort_rows(
        expected
    )
