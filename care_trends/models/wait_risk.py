"""Predict the probability that an organisation's next report includes any 12-hour waits.

The model is a logistic regression on lagged features from earlier reports and on seasonality.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from care_trends.functions.periods import month_number
from care_trends.models.backtest import HELD_OUT_PERIODS, get_holdout_start
from care_trends.storage import checkpoint


def _trailing_window_sql(n_reports: int | str) -> str:
    frame = f"ROWS BETWEEN {n_reports} PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY org_code ORDER BY period {frame})"


# Every window ends at the previous report to prevent target leakage.
_FEATURES = (
    f"avg(int(actual)) {_trailing_window_sql(1)}",
    f"avg(int(actual)) {_trailing_window_sql(4)}",
    f"avg(int(actual)) {_trailing_window_sql(12)}",
    f"avg(int(actual)) {_trailing_window_sql('UNBOUNDED')}",
    f"avg(waits) {_trailing_window_sql(1)}",
    f"avg(waits) {_trailing_window_sql(4)}",
    f"avg(shorter_waits) {_trailing_window_sql(4)}",
    "coalesce(sin(month * pi() / 6), 0)",
    "coalesce(cos(month * pi() / 6), 0)",
)


def backtest_wait_risk(
    monthly: DataFrame, n_periods: int = HELD_OUT_PERIODS
) -> DataFrame:
    """Train on earlier periods and score the last ``n_periods``, with the previous outcome as baseline."""
    is_held_out = col("period") >= get_holdout_start(monthly, n_periods)
    examples = checkpoint(_build_features(monthly))
    risk = _fit_model(examples.filter(~is_held_out))
    return examples.filter(is_held_out).select(
        "org_code", "period", "actual", "baseline", risk.alias("risk")
    )


def risk_squared_errors() -> tuple[Column, Column]:
    """Return the squared error expressions for a backtest's predicted risk and its baseline."""
    return expr("pow(risk - int(actual), 2)"), expr("int(baseline <> actual)")


def _build_features(monthly: DataFrame) -> DataFrame:
    reports = monthly.filter("twelve_plus IS NOT NULL").select(
        "org_code",
        "period",
        month_number("period").alias("month"),
        expr("twelve_plus > 0 AS actual"),
        expr("log1p(greatest(twelve_plus, 0)) AS waits"),
        expr("log1p(greatest(four_to_twelve, 0)) AS shorter_waits"),
    )
    return reports.selectExpr(
        "org_code",
        "period",
        "actual",
        f"max(actual) {_trailing_window_sql(1)} AS baseline",
        f"array({', '.join(_FEATURES)}) AS features",
    ).filter("baseline IS NOT NULL")


def _fit_model(training: DataFrame) -> Column:
    """Train the model, and return its prediction as an expression over ``features``."""
    if training.select("actual").distinct().count() < 2:
        # Training needs both classes; fall back to fixed probabilities based on the previous report.
        return expr("if(baseline, 0.8D, 0.2D)")
    labelled = training.select(
        col("actual").cast("double").alias("label"),
        array_to_vector(col("features")).alias("features"),
    )
    model = LogisticRegression(maxIter=30, regParam=1e-4, tol=1e-5).fit(labelled)
    terms = (
        f"{weight:.17e}D * features[{i}]" for i, weight in enumerate(model.coefficients)
    )
    return expr(f"1 / (1 + exp(-({model.intercept:.17e}D + {' + '.join(terms)})))")
