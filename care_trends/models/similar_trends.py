"""Approximate nearest-neighbour search for organisations with correlated admission trends.

A *shape* is a series that is mean-centred and scaled to unit length, so the dot product of two
shapes is their correlation. Each organisation is compared with the members of its leaf in several
independent trees, and has converged once the trees agree on its best attainable correlations. Only
unconverged organisations are searched again, using new trees with larger leaves. Series without any
structure therefore fall back to an exact search, at its full cost.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from care_trends.models.shape_index import assign_leaves, to_shape_matrix
from care_trends.operators.cohorts import aggregate_complete_reporters
from care_trends.operators.joins import lookup_join
from care_trends.operators.series import select_indicators
from care_trends.session import register_pickle_by_value
from care_trends.storage import checkpoint

register_pickle_by_value(__name__)
logger = logging.getLogger(__name__)

CELL_SIZE = 1000

# A peer is acceptable if its correlation is within this tolerance of the true k-th best peer's.
CORRELATION_SLACK = 0.02

_TREES_PER_ROUND = 6

# A code has converged once its acceptable peers have been retrieved this many times on average.
_SIGHTINGS_PER_PEER = 2

# Each task compares up to roughly this many queries with roughly this many candidates.
_TILE_SIDE = 20_000
_SCORES_PER_CHUNK = 2_000_000

_SIGHTING = "org_code string, peer_code string, correlation double, n_sightings long"


class SearchRound(NamedTuple):
    """The ``peers`` of the codes that converged in one search round, and the round's cost."""

    peers: DataFrame
    n_seekers: int
    n_comparisons: int


def find_similar_trends(
    monthly: DataFrame, n_peers: int = 5, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the ``n_peers`` most correlated peers of each complete reporter whose admissions vary."""
    empty_matches = monthly.sparkSession.createDataFrame([], _SIGHTING)
    rounds = run_search_rounds(
        checkpoint(_build_shape_vectors(monthly)), n_peers, cell_size
    )
    peers = reduce(
        DataFrame.union,
        (result.peers for result in rounds),
        _rank_and_check_convergence(empty_matches, 1, 0),
    )
    return peers.select("org_code", "rank", "peer_code", "correlation")


def run_search_rounds(
    shapes: DataFrame, n_peers: int, cell_size: int
) -> Iterator[SearchRound]:
    """Search leaves of ``cell_size``, doubling the size each round for unconverged codes."""
    n_shapes = n_queries = shapes.count()
    queries = shapes.select("org_code")
    matches = shapes.sparkSession.createDataFrame([], _SIGHTING)
    for round_index in count():
        if not n_queries:
            return
        n_leaves = math.ceil(n_shapes / (cell_size * 2**round_index))
        # Exact search is cheaper once one leaf per tree adds up to the size of the whole dataset.
        is_exact = n_leaves <= _TREES_PER_ROUND
        if is_exact:
            leaves = shapes.selectExpr("org_code", "0L AS tree", "0L AS leaf")
        else:
            leaves = assign_leaves(shapes, n_leaves, _TREES_PER_ROUND, seed=round_index)
        all_matches = matches.union(
            _search_leaves(shapes, queries, leaves, 2 * n_peers)
        )
        # Split the tolerance across the remaining possible doublings of the leaf size.
        tolerance = math.inf if is_exact else CORRELATION_SLACK / math.log2(n_leaves)
        ranked = checkpoint(
            _rank_and_check_convergence(all_matches, n_peers, tolerance)
        )
        is_converged = col("is_done") | lit(is_exact)

        n_compared = (
            n_shapes if is_exact else _TREES_PER_ROUND * math.ceil(n_shapes / n_leaves)
        )
        logger.info(
            "compared %d codes with %d of %d each", n_queries, n_compared, n_shapes
        )
        peers = ranked.filter(is_converged & (col("rank") <= n_peers))
        yield SearchRound(peers, n_queries, n_queries * n_compared)
        unconverged = ranked.filter(~is_converged)
        queries = unconverged.filter("rank = 1").select("org_code")
        matches = unconverged.select(*matches.columns)
        n_queries = queries.count()


def _build_shape_vectors(monthly: DataFrame) -> DataFrame:
    points = sort_array(collect_list(struct("period", "emergency_sum")))
    totals = points["emergency_sum"].alias("totals")
    return (
        aggregate_complete_reporters(
            select_indicators(monthly), totals, avg("emergency_sum").alias("mean")
        )
        .filter("array_min(totals) < array_max(totals)")
        .selectExpr("org_code", "transform(totals, total -> total - mean) AS centred")
        .selectExpr(
            "org_code",
            """aggregate(centred, 0D, (squares, x) -> squares + x * x,
                         squares -> transform(centred, x -> x / sqrt(squares))) AS shape""",
        )
    )


def _rank_and_check_convergence(
    matches: DataFrame, n_peers: int, tolerance: float
) -> DataFrame:
    """Rank each code's best peers so far and flag convergence in ``is_done``.

    A code has converged when the search repeatedly retrieves peers, whether the same or different
    ones, that are within ``tolerance`` of its k-th best or better. Better peers are at least as
    likely to be retrieved, so few can have been missed.
    """
    org_window = Window.partitionBy("org_code")
    kth_correlation = F.max(when(col("rank") == n_peers, col("correlation"))).over(
        org_window
    )
    weight = least("n_sightings", lit(2 * _SIGHTINGS_PER_PEER))
    return (
        matches.repartition("org_code")
        .groupBy("org_code", "peer_code")
        .agg(
            F.max("correlation").alias("correlation"),
            F.sum("n_sightings").alias("n_sightings"),
        )
        .withColumn(
            "rank",
            row_number().over(org_window.orderBy(desc("correlation"), "peer_code")),
        )
        .filter(col("rank") <= _SIGHTINGS_PER_PEER * n_peers)
        .withColumn("is_good", col("correlation") >= kth_correlation - tolerance)
        .withColumn(
            "support", F.sum(when(col("is_good"), weight).otherwise(0)).over(org_window)
        )
        .withColumn("is_done", col("support") >= _SIGHTINGS_PER_PEER * n_peers)
    )


def _search_leaves(
    shapes: DataFrame, queries: DataFrame, leaves: DataFrame, n_neighbours: int
) -> DataFrame:
    """Find each query's nearest neighbours in each of its leaves, splitting large leaves into tiles."""
    query_flags = queries.withColumn("is_seeker", lit(True))
    leaf_members = checkpoint(leaves.join(query_flags, "org_code", "left"))
    tile_counts = (
        leaf_members.groupBy("tree", "leaf")
        .agg(
            expr(f"ceil(count(is_seeker) / {_TILE_SIDE}) AS n_rows"),
            expr(f"ceil(count(*) / {_TILE_SIDE}) AS n_columns"),
        )
        .filter("n_rows > 0")
    )
    tiles = (
        lookup_join(leaf_members, tile_counts, ["tree", "leaf"])
        .join(shapes, "org_code")
        .withColumn("seeks", expr("explode(array_compact(array(false, is_seeker)))"))
        .withColumn("tile_row", _explode_tile_indices("n_rows", col("seeks")))
        .withColumn("tile_column", _explode_tile_indices("n_columns", ~col("seeks")))
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["seeks"].to_numpy()
        return _find_nearest_neighbours(
            tile.filter(is_query), tile.filter(~is_query), n_neighbours
        )

    by_tile = tiles.groupBy("tree", "leaf", "tile_row", "tile_column")
    return by_tile.applyInArrow(search_tile, _SIGHTING)


def _explode_tile_indices(count_col: str, is_hash_partitioned: Column) -> Column:
    hashed_index = expr(f"array(pmod(xxhash64(org_code), {count_col}))")
    return explode(
        when(is_hash_partitioned, hashed_index).otherwise(
            expr(f"sequence(0, {count_col} - 1)")
        )
    )


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, n: int
) -> pa.Table:
    """Return at least the top ``n`` candidates for each query, excluding self-matches."""
    indices, products = _top_dot_products(
        to_shape_matrix(queries), to_shape_matrix(candidates), n + 1
    )
    matches = pa.table(
        {
            "org_code": queries["org_code"].take(
                np.arange(len(indices)).repeat(indices.shape[1])
            ),
            "peer_code": candidates["org_code"].take(indices.ravel()),
            "correlation": products.ravel().clip(-1, 1),
            "n_sightings": np.ones(indices.size, np.int64),
        }
    )
    return matches.filter(pc.not_equal(matches["org_code"], matches["peer_code"]))


def _top_dot_products(
    left: np.ndarray, right: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each left row's top ``n`` dot products, in bounded memory."""
    n = min(n, len(right))
    indices = np.empty((len(left), n), np.int32)
    products = np.empty((len(left), n))
    if n:
        rows_per_chunk = max(1, _SCORES_PER_CHUNK // len(right))
        for start in range(0, len(left), rows_per_chunk):
            chunk = slice(start, start + rows_per_chunk)
            scores = left[chunk] @ right.T
            indices[chunk] = scores.argpartition(-n, axis=1)[:, -n:]
            products[chunk] = np.take_along_axis(scores, indices[chunk], axis=1)
    return indices, products
