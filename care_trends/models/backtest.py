"""Backtest models on the most recent periods, which are held out from training."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, desc, try_divide

from care_trends.sources.outputs import publish
from care_trends.storage import Folder

logger = logging.getLogger(__name__)

HELD_OUT_PERIODS = 6


def get_holdout_start(df: DataFrame, n_periods: int = HELD_OUT_PERIODS) -> str:
    """Return the earliest of the last ``n_periods`` distinct periods, or ``""`` for empty input."""
    latest_periods = (
        df.select("period").distinct().orderBy(desc("period")).limit(n_periods)
    )
    return min((row.period for row in latest_periods.collect()), default="")


def compare_errors(
    results: DataFrame, model_error: Column, baseline_error: Column
) -> DataFrame:
    """Return a single row with the mean model error, the mean baseline error and their ratio."""
    return results.agg(
        count("*").alias("n_rows"),
        avg(model_error).alias("model_error"),
        avg(baseline_error).alias("baseline_error"),
    ).withColumn("error_ratio", try_divide("model_error", "baseline_error"))


def save_backtest(
    results: DataFrame, errors: tuple[Column, Column], folder: Folder
) -> DataFrame:
    """Publish ``predictions`` and a model-vs-baseline ``errors`` summary; return predictions."""
    predictions = publish(results, folder / "predictions")
    summary = publish(compare_errors(predictions, *errors), folder / "errors")
    logger.info("backtest in %s: %s", folder.path, summary.first().asDict())
    return predictions
