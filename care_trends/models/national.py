"""Estimate the national trend shared by all organisations: seasonality, growth and shocks."""

from collections import defaultdict
from dataclasses import dataclass
from statistics import median

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    log,
    when,
)

# Larger month-over-month log changes indicate a data entry error or a merger, and are clipped.
_MAX_NATIONAL_CHANGE = 0.3

# Minimum sample size for a meaningful estimate of a month's national change.
_MIN_ORGANISATIONS = 3

# Months below this fraction of the typical row count are assumed to contain only spurious rows.
_MIN_REPORTING_RATE = 0.4

# An organisation missing from fewer of the latest months may just have skipped those reports.
MIN_INACTIVE_MONTHS = 2


def monthly_change(log_value: Column, limit: float) -> Column:
    """Return the month-over-month change per organisation, clipped to ``limit``; null after a gap."""
    org_window = Window.partitionBy("org_code").orderBy("month")
    change = log_value - lag(log_value).over(org_window)
    is_valid = (col("month") - lag("month").over(org_window) == 1) & change.isNotNull()
    return when(is_valid, greatest(least(change, lit(limit)), lit(-limit)))


@dataclass(frozen=True)
class NationalPath:
    """The national trend as mean month-over-month log changes, unaffected by openings and closures.

    ``reported`` lists the months with sufficient coverage, excluding those with only spurious rows.
    """

    months: range
    reported: list[int]
    changes: dict[int, float]

    @classmethod
    def fit(cls, df: DataFrame, measure: Column) -> "NationalPath":
        """Fit the trend over the month range of ``df``, using rows where ``measure`` is positive."""
        monthly_stats = (
            df.select("org_code", "month", log(measure).alias("level"))
            .withColumn("change", monthly_change(col("level"), _MAX_NATIONAL_CHANGE))
            .groupBy("month")
            .agg(
                avg("change").alias("change"),
                count("change").alias("n"),
                count("*").alias("n_rows"),
            )
            .collect()
        )
        months = [row.month for row in monthly_stats] or [0]
        changes = {
            row.month: row.change
            for row in monthly_stats
            if row.n >= _MIN_ORGANISATIONS
        }
        # Weight the median by row count so that many sparse months do not skew it.
        row_counts = [row.n_rows for row in monthly_stats] or [1]
        median_count = np.quantile(
            row_counts, 0.5, weights=row_counts, method="inverted_cdf"
        )
        covered_months = (
            month
            for month, n in zip(months, row_counts)
            if n >= _MIN_REPORTING_RATE * median_count
        )
        return cls(
            range(min(months), max(months) + 1),
            sorted({*covered_months, *changes}),
            changes,
        )

    @property
    def latest_month(self) -> int:
        return self.reported[-1]

    @property
    def active_since(self) -> int:
        """The cutoff month: organisations that reported in or after it are active, the rest closed."""
        return self.reported[-MIN_INACTIVE_MONTHS:][0]

    def attach(self, df: DataFrame, months_ahead: int = 0) -> DataFrame:
        """Join the ``national`` log level onto rows up to ``months_ahead`` past the fitted range."""
        months = range(self.months.start, self.months.stop + months_ahead)
        trend = pa.table(
            {"month": pa.array(months, pa.int32()), "national": self._levels(months)}
        )
        # Safe to broadcast: four-digit years limit the range to 120,000 months.
        return df.join(broadcast(df.sparkSession.createDataFrame(trend)), "month")

    def _levels(self, months: range) -> np.ndarray:
        """Return cumulative log levels, imputing missing changes with the calendar month's median.

        Growth is extrapolated for one year only; after that, seasonality repeats around a fixed level.
        """
        by_calendar_month = defaultdict(list)
        for month, change in self.changes.items():
            by_calendar_month[month % 12].append(change)
        medians = np.array(
            [
                median(by_calendar_month[calendar_month] or [0.0])
                for calendar_month in range(12)
            ]
        )
        seasonal = medians - medians.mean()
        expected = (
            (medians if month - 12 in self.changes else seasonal)[month % 12]
            for month in months
        )
        return np.cumsum(list(map(self.changes.get, months, expected)))
