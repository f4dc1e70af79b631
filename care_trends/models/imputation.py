"""Impute admissions for missing months as organisation size times period level.

The factors are fitted to reproduce the marginal totals of every organisation and period. Given the
levels, each size has a closed form, leaving one unknown per period. Newton's method solves for
these in a few passes, whereas iterative proportional fitting can take thousands when few
organisations link the periods.

The period-by-period Hessian is never materialised. Each pass multiplies it by a block of search
directions, and each Newton step is solved in the span of a few such blocks, as in enlarged
conjugate gradients (Grigori, Moufawad and Nataf, 2016). Memory is thus linear in the period count.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit

from care_trends.models.passes import sum_over_batches
from care_trends.operators.joins import lookup_join
from care_trends.operators.series import select_indicators
from care_trends.session import register_pickle_by_value
from care_trends.storage import checkpoint

register_pickle_by_value(__name__)

_BLOCK_WIDTH = 64
_BLOCKS_PER_STEP = 24
_MAX_STEPS = 500
_MAX_STEP = 4.0
_STEP_TOLERANCE = 1e-4
_TOLERANCE = 1e-10


def impute_missing_months(monthly: DataFrame) -> DataFrame:
    """Return an ``estimate`` per organisation for gaps between two months with admissions."""
    indicators = select_indicators(monthly)
    periods = _periods_with_admissions(indicators)
    indexed_periods = periods.select(["period"]).append_column(
        "slot", pa.array(range(periods.num_rows), pa.int32())
    )
    period_lookup = monthly.sparkSession.createDataFrame(indexed_periods)
    organisations = checkpoint(
        lookup_join(indicators, period_lookup, ["period"])
        .groupBy("org_code")
        .agg(
            expr(
                "double(sum(emergency_sum) FILTER (WHERE emergency_sum > 0)) AS total"
            ),
            expr(
                "sort_array(collect_list(slot) FILTER (WHERE emergency_sum > 0)) AS used"
            ),
            expr("collect_list(slot) AS reported"),
        )
        .filter("total > 0")
    )
    # Organisations with admissions in the same periods are aggregated into one row for the fit.
    patterns = checkpoint(
        organisations.groupBy("used").agg(F.sum("total").alias("total"))
    )
    levels = _fit_levels(
        patterns, periods["total"].to_numpy(), periods["mean"].to_numpy()
    )

    levels_col = lit(levels).cast("array<double>")
    exposure = aggregate("used", lit(0.0), lambda acc, slot: acc + levels_col[slot])
    missing = organisations.withColumn("size", col("total") / exposure).selectExpr(
        "org_code",
        "size",
        "explode(array_except(sequence(array_min(used), array_max(used)), reported)) AS slot",
    )
    estimate = (col("size") * levels_col[col("slot")]).alias("estimate")
    return lookup_join(missing, period_lookup, ["slot"]).select(
        "org_code", "period", estimate
    )


def _periods_with_admissions(df: DataFrame) -> pa.Table:
    return (
        df.filter("emergency_sum > 0")
        .groupBy("period")
        .agg(
            expr("double(sum(emergency_sum)) AS total"),
            expr("avg(emergency_sum) AS mean"),
        )
        .toArrow()
        .sort_by("period")
    )


def _fit_levels(
    patterns: DataFrame, totals: np.ndarray, initial_levels: np.ndarray
) -> np.ndarray:
    """Minimise the convex Poisson loss over log levels by Newton's method with step halving."""
    if not len(totals):
        return totals
    log_levels = np.log(initial_levels)
    best_loss = np.inf
    step = np.zeros(len(totals))
    scale = np.sqrt(totals)
    first_block = _build_search_directions(scale, np.empty((len(totals), 0)))
    for _ in range(_MAX_STEPS):
        candidate = log_levels + step
        evaluate = partial(_evaluate_fit, patterns, np.exp(candidate), scale)
        loss, fitted, hessian_products = evaluate(first_block)
        loss -= totals @ candidate
        if loss > best_loss + _TOLERANCE * totals.sum():
            step /= 2
            continue
        log_levels, best_loss = candidate, loss
        neg_gradient = (totals - fitted) / scale
        basis = first_block
        has_converged = np.abs(fitted / totals - 1).max() < _TOLERANCE
        for _ in range(_BLOCKS_PER_STEP):
            # Levels are identifiable only up to a common factor; a tiny ridge makes them unique.
            projected_hessian = basis.T @ hessian_products + 1e-12 * np.eye(
                basis.shape[1]
            )
            weights = np.linalg.solve(projected_hessian, basis.T @ neg_gradient)
            step = basis @ weights / scale
            residual = neg_gradient - hessian_products @ weights
            if has_converged or np.linalg.norm(
                residual
            ) <= _STEP_TOLERANCE * np.linalg.norm(neg_gradient):
                break
            if not (block := _build_search_directions(residual, basis)).size:
                break
            basis = np.hstack([basis, block])
            hessian_products = np.hstack([hessian_products, evaluate(block)[2]])
        step /= max(1, np.abs(step).max() / _MAX_STEP)
        if has_converged:
            return np.exp(log_levels + step)
    raise RuntimeError(f"the monthly levels did not settle in {_MAX_STEPS} steps")


def _build_search_directions(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Split ``vector`` into contiguous period ranges and orthonormalise them against ``basis``."""
    period_ids = np.arange(len(vector))
    block = np.zeros((len(vector), _BLOCK_WIDTH))
    block[period_ids, period_ids * _BLOCK_WIDTH // len(vector)] = vector
    block /= np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    directions, singular_values, _ = np.linalg.svd(
        block - basis @ (basis.T @ block), full_matrices=False
    )
    return directions[:, singular_values > 1e-6]


def _evaluate_fit(
    patterns: DataFrame, levels: np.ndarray, scale: np.ndarray, block: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss's size term, the fitted totals and the Hessian-block product in one pass."""
    sums = sum_over_batches(patterns, partial(_batch_sums, levels, block.T / scale))
    fitted, *hessian_products = sums[1:].reshape(-1, len(levels))
    return sums[0], fitted, (hessian_products / scale).T


def _batch_sums(
    levels: np.ndarray, directions: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    totals = batch["total"].to_numpy()
    row_ids = np.repeat(
        np.arange(len(totals)), pc.list_value_length(batch["used"]).to_numpy()
    )
    period_ids = batch["used"].flatten().to_numpy()
    exposure = np.bincount(row_ids, levels[period_ids])
    shares = levels[period_ids] / exposure[row_ids]
    fitted = totals[row_ids] * shares
    sums = [[totals @ np.log(exposure)], np.bincount(period_ids, fitted, len(levels))]
    for direction in directions:
        centred = (
            direction[period_ids]
            - np.bincount(row_ids, shares * direction[period_ids])[row_ids]
        )
        sums.append(np.bincount(period_ids, fitted * centred, len(levels)))
    return np.concatenate(sums)
