"""A multi-level index that partitions unit vectors into equal-sized leaves by similarity.

Each tree is a residual quantiser: every level selects the nearest of a few centroids and passes the
residual to the next. Sorting by the resulting path places similar vectors next to each other, and
the sorted list is split into leaves. Nodes on the same level share their centroids, so a tree over
n vectors needs only O(log n) of them. They are fitted on all vectors and scale to any input size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size, struct, xxhash64

from care_trends.models.passes import sum_over_batches
from care_trends.operators.places import add_row_number
from care_trends.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BRANCHING_FACTOR = 4
_TRAINING_ITERATIONS = 3
_PATHS_SCHEMA = "org_code string, tree long, path long"


def assign_leaves(
    shapes: DataFrame, n_leaves: int, n_trees: int, seed: int
) -> DataFrame:
    """Assign each ``org_code`` to a ``leaf`` in each ``tree``. Different seeds give different trees."""
    n_shapes, n_dims = shapes.agg(count("*"), F.max(size("shape"))).first()
    # Add one level more than the leaves require, so that leaf boundaries also follow the data.
    depth = math.ceil(math.log(n_leaves, _BRANCHING_FACTOR)) + 1
    centres = np.random.default_rng(seed).normal(
        0, 1e-3, (n_trees, depth, _BRANCHING_FACTOR, n_dims)
    )
    mean = sum_over_batches(shapes, _column_sums) / n_shapes
    for _ in range(_TRAINING_ITERATIONS):
        branch_stats = sum_over_batches(shapes, partial(_branch_sums, mean, centres))
        totals, counts = np.split(
            branch_stats.reshape(*centres.shape[:-1], -1), [n_dims], axis=-1
        )
        centres = np.where(counts > 0, totals / np.maximum(counts, 1), centres)

    paths = shapes.mapInArrow(
        partial(_compute_tree_paths, mean, centres), _PATHS_SCHEMA
    )
    sort_key = struct("path", xxhash64("tree", "org_code", lit(seed)), "org_code")
    leaf_sql = f"place DIV {-(-n_shapes // n_leaves)} AS leaf"
    return add_row_number(paths, ["tree"], sort_key).selectExpr(
        "org_code", "tree", leaf_sql
    )


def to_shape_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = np.asarray(pc.list_flatten(table["shape"]))
    return values.reshape(table.num_rows, -1 if table.num_rows else 0)


def _traverse_tree(
    vectors: np.ndarray, tree: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each level, the residual vectors and the index of each one's nearest centroid."""
    for centres in tree:
        branch = (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        yield vectors, branch
        vectors = vectors - centres[branch]


def _column_sums(batch: pa.RecordBatch) -> np.ndarray:
    return to_shape_matrix(batch).sum(axis=0)


def _branch_sums(
    mean: np.ndarray, centres: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the sum of the assigned residuals, followed by their count, per tree, level and branch."""
    vectors = to_shape_matrix(batch) - mean
    return np.array(
        [
            np.eye(_BRANCHING_FACTOR)[branch].T
            @ np.column_stack([residuals, np.ones(len(residuals))])
            for tree in centres
            for residuals, branch in _traverse_tree(vectors, tree)
        ]
    )


def _compute_tree_paths(
    mean: np.ndarray, centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_shape_matrix(batch) - mean
        for tree_id, tree in enumerate(centres):
            path = np.zeros(len(vectors), np.int64)
            for _, branch in _traverse_tree(vectors, tree):
                path = path * _BRANCHING_FACTOR + branch
            yield pa.record_batch(
                {
                    "org_code": batch["org_code"],
                    "tree": np.full(len(path), tree_id),
                    "path": path,
                }
            )
