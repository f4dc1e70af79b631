"""Forecast emergency admissions.

A forecast is the product of the organisation's recent level, the national path and the
organisation's own annual seasonality. Seasonality is fitted to clipped month-on-month changes and
the level is a median, so forecasts are robust to data entry errors and past mergers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, max_by, row_number, when

from care_trends.functions.periods import period_from_month_number
from care_trends.models.backtest import HELD_OUT_PERIODS, get_holdout_start
from care_trends.models.national import NationalPath, monthly_change
from care_trends.operators.series import select_dated_indicators

_LEVEL_REPORTS = 5
_MAX_ORG_CHANGE = 0.15

# Ridge penalty worth about two months of data; shrinks seasonality to near zero on short histories.
_SEASONAL_PENALTY = 0.3

_FOURIER_TERMS = ("sin", "cos")
_SEASONAL_FACTOR_SQL = "exp(national + sin_weight * sin(month * pi() / 6) + cos_weight * cos(month * pi() / 6))"


def backtest_forecast(
    monthly: DataFrame, n_periods: int = HELD_OUT_PERIODS
) -> DataFrame:
    """Forecast the last ``n_periods`` from earlier data, alongside a naive last-value baseline."""
    indicators = select_dated_indicators(monthly)
    is_held_out = col("period") >= get_holdout_start(indicators, n_periods)
    national_path = NationalPath.fit(
        indicators, when(~is_held_out, col("emergency_sum"))
    )
    with_national = national_path.attach(indicators)
    forecasts = _forecast(
        with_national.filter(~is_held_out), with_national.filter(is_held_out)
    )
    return forecasts.selectExpr(
        "org_code", "period", "emergency_sum AS actual", "baseline", "forecast"
    )


def forecast_errors() -> tuple[Column, Column]:
    """Return the absolute error expressions for a backtest's forecast and baseline."""
    return expr("abs(forecast - actual)"), expr("abs(baseline - actual)")


def forecast_ahead(monthly: DataFrame, n_months: int = HELD_OUT_PERIODS) -> DataFrame:
    """Forecast the ``n_months`` after the latest month for every active organisation."""
    if n_months < 1:
        raise ValueError("n_months must be at least 1")
    indicators = select_dated_indicators(monthly)
    national_path = NationalPath.fit(indicators, col("emergency_sum"))
    active_orgs = (
        indicators.filter(col("month") >= national_path.active_since)
        .select("org_code")
        .distinct()
    )
    horizon_sql = f"sequence({national_path.latest_month + 1}, {national_path.latest_month + n_months:d})"
    targets = active_orgs.selectExpr("org_code", f"explode({horizon_sql}) AS month")
    forecasts = _forecast(
        national_path.attach(indicators), national_path.attach(targets, n_months)
    )
    return forecasts.select(
        "org_code", period_from_month_number(col("month")).alias("period"), "forecast"
    )


def _forecast(history: DataFrame, targets: DataFrame) -> DataFrame:
    with_params = targets.join(_fit_organisations(history), "org_code")
    return with_params.withColumn(
        "forecast", expr(f"greatest(level, 0) * {_SEASONAL_FACTOR_SQL}")
    )


def _fit_organisations(history: DataFrame) -> DataFrame:
    """Fit each organisation's seasonal weights and ``level``; ``baseline`` is its latest value."""
    org_change = monthly_change(expr("ln(emergency_sum) - national"), _MAX_ORG_CHANGE)
    changes = history.withColumn("change", org_change).selectExpr(
        "*",
        *(
            f"nvl2(change, {term}(month * pi() / 6) - {term}((month - 1) * pi() / 6), 0) AS {term}"
            for term in _FOURIER_TERMS
        ),
    )
    org_window = "OVER (PARTITION BY org_code)"
    fitted = changes.selectExpr(
        "*",
        *(
            f"""sum({term} * coalesce(change, 0)) {org_window}
                / (sum({term} * {term}) {org_window} + {_SEASONAL_PENALTY}) AS {term}_weight"""
            for term in _FOURIER_TERMS
        ),
    )
    recency_rank = row_number().over(
        Window.partitionBy("org_code").orderBy(desc("month"))
    )
    return (
        fitted.withColumn("age", recency_rank)
        .filter(col("age") <= _LEVEL_REPORTS)
        .groupBy("org_code")
        .agg(
            *(
                F.max(f"{term}_weight").alias(f"{term}_weight")
                for term in _FOURIER_TERMS
            ),
            expr(f"median(emergency_sum / {_SEASONAL_FACTOR_SQL}) AS level"),
            max_by("emergency_sum", "month").alias("baseline"),
        )
    )
