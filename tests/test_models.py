"""Tests for models against brute-force results, synthetic ground truth and holdout months."""

from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from care_trends.models import forecast, similar_trends, wait_risk
from care_trends.models.imputation import impute_missing_months
from care_trends.models.peer_groups import PROFILE_FEATURES, assign_peer_groups
from care_trends.plans import analysis, modelling
from care_trends.plans.analysis_sql import EXACT_LONG_WAIT_REACH
from care_trends.sources.outputs import read_published
from care_trends.sources.tables import TableReader
from tests.support import frame, month, report, collect_sorted_rows, run_sql, series

EMERGENCY_COLUMNS = ["emergency_type1", "emergency_type2", "emergency_other"]


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_monthly(data_dir):
    monthly_pdf = pd.read_parquet(f"{data_dir}/monthly_data.parquet").sort_values(
        "period"
    )
    return monthly_pdf.assign(total=monthly_pdf[EMERGENCY_COLUMNS].sum(axis=1))


def make_admissions_df(spark, **values_by_code):
    rows = [
        row
        for code in values_by_code
        for row in series(code, "emergency_type1", values_by_code[code])
    ]
    return frame(spark, "monthly_data", rows)


def to_sorted_tuples(pdf, *columns):
    return sorted(pdf[list(columns)].itertuples(index=False, name=None))


def test_forecast_covers_all_holdout_rows_with_history(spark, data_dir):
    monthly_pdf = read_monthly(data_dir)
    monthly_pdf = monthly_pdf[
        monthly_pdf.period.str.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])")
    ]
    is_holdout = monthly_pdf.period.isin(sorted(set(monthly_pdf.period))[-6:])
    baseline = (
        monthly_pdf[~is_holdout].groupby("org_code").total.last().rename("baseline")
    )
    expected = monthly_pdf[is_holdout].join(baseline, on="org_code", how="inner")

    result = modelling.emergency_forecast(spark, data_dir).toPandas()
    assert to_sorted_tuples(
        result, "org_code", "period", "actual", "baseline"
    ) == to_sorted_tuples(expected, "org_code", "period", "total", "baseline")
    assert all(0 <= value < np.inf for value in result.forecast)


def test_wait_risk_covers_all_holdout_rows_with_history(spark, data_dir):
    monthly_pdf = read_monthly(data_dir)
    labelled_pdf = monthly_pdf.dropna(subset="twelve_plus").eval(
        "actual = twelve_plus > 0"
    )
    labelled_pdf["baseline"] = labelled_pdf.groupby("org_code").actual.shift()
    expected = labelled_pdf[
        labelled_pdf.period.isin(sorted(set(monthly_pdf.period))[-6:])
    ].dropna(subset="baseline")

    result = modelling.long_wait_risk(spark, data_dir).toPandas()
    columns = ["org_code", "period", "actual", "baseline"]
    assert to_sorted_tuples(result, *columns) == to_sorted_tuples(expected, *columns)
    assert all(0 <= value <= 1 for value in result.risk)


def test_forecast_outperforms_naive_baseline(spark, sample_dir, folder):
    result = modelling.emergency_forecast(spark, sample_dir, folder.path).toPandas()
    errors = result[["forecast", "baseline"]].sub(result.actual, axis=0).abs().sum()
    error_ratio = errors.forecast / errors.baseline
    assert error_ratio < 0.7
    assert read_published(folder / "errors").first().error_ratio == pytest.approx(
        error_ratio
    )


def test_wait_risk_outperforms_naive_baseline(spark, sample_dir, folder):
    result = modelling.long_wait_risk(spark, sample_dir, folder.path).toPandas()
    error_ratio = ((result.risk - result.actual) ** 2).mean() / (
        result.baseline != result.actual
    ).mean()
    assert error_ratio < 0.75
    assert read_published(folder / "errors").first().error_ratio == pytest.approx(
        error_ratio
    )


@pytest.mark.parametrize(
    "model, measure, first_changed, last_compared",
    [
        (forecast.backtest_forecast, "emergency_type1", "2023-07", "2023-12"),
        (wait_risk.backtest_wait_risk, "twelve_plus", "2023-09", "2023-09"),
        (wait_risk.backtest_wait_risk, "four_to_twelve", "2023-07", "2023-07"),
    ],
)
def test_models_do_not_leak_future_data(
    spark, sample_dir, model, measure, first_changed, last_compared
):
    def collect_predictions(df):
        return [
            row[-1]
            for row in collect_sorted_rows(
                model(df).where(col("period") <= last_compared)
            )
        ]

    monthly_df = TableReader(spark, sample_dir).monthly
    perturbed_col = col(measure) + when(col("period") >= first_changed, 777).otherwise(
        0
    )
    expected = collect_predictions(monthly_df)
    assert collect_predictions(
        monthly_df.withColumn(measure, perturbed_col)
    ) == pytest.approx(expected, abs=1e-8)


def test_forecast_captures_per_org_seasonality_and_ignores_outlier(spark):
    seasonal_values = [
        int(1000 * np.exp(0.2 * np.sin(np.pi * index / 6))) for index in range(42)
    ]
    history = [*seasonal_values[:35], 10 * seasonal_values[35]]
    monthly_df = make_admissions_df(
        spark, WAVE=history, CLOSED=[5] * 20, NEW=[...] * 35 + [None]
    )
    forecasts = collect_sorted_rows(forecast.forecast_ahead(monthly_df))
    assert forecasts[:6] == [("NEW", month(index), 0) for index in range(36, 42)]
    assert [value for _, _, value in forecasts[6:]] == pytest.approx(
        seasonal_values[36:], rel=0.08
    )


def test_forecast_starts_after_latest_month_despite_preceding_gap(spark, sample_dir):
    monthly_df = TableReader(spark, sample_dir).monthly.where(
        "period <= '2021-11' AND period <> '2021-10'"
    )
    forecast_pdf = forecast.forecast_ahead(monthly_df).toPandas()
    assert sorted(set(forecast_pdf.period)) == [month(n, "2021-12") for n in range(6)]
    recent_pdf = read_monthly(sample_dir).query("period in ('2021-09', '2021-11')")
    assert set(forecast_pdf.org_code) == set(recent_pdf.org_code)


def test_forecast_includes_org_missing_only_latest_month(spark):
    monthly_df = make_admissions_df(
        spark, A=[9] * 12, B=[9] * 12, SKIPS=[7] * 11, CLOSED=[5] * 10
    )
    forecast_df = forecast.forecast_ahead(monthly_df, 1)
    assert collect_sorted_rows(forecast_df) == [
        ("A", month(12), 9),
        ("B", month(12), 9),
        ("SKIPS", month(12), 7),
    ]


def test_forecast_is_robust_to_outlier_periods(spark):
    declining_values = [int(9000 * 0.97**index) for index in range(30)]
    outlier_rows = [
        report(period, "A", emergency_type1=4000) for period in ("0001-01", "9999-12")
    ]
    monthly_df = make_admissions_df(
        spark, A=declining_values, B=declining_values, C=declining_values
    ).union(frame(spark, "monthly_data", outlier_rows))
    for forecast_df in (
        forecast.backtest_forecast(monthly_df),
        forecast.forecast_ahead(monthly_df),
    ):
        forecasts = collect_sorted_rows(forecast_df, "org_code", "forecast")
        assert {code for code, _ in forecasts} == {"A", "B", "C"}
        assert all(2500 < value < 5000 for _, value in forecasts)


def test_imputation_matches_iterative_proportional_fitting(spark, data_dir):
    pivot_pdf = read_monthly(data_dir).pivot(
        index="org_code", columns="period", values="total"
    )
    pivot_pdf = pivot_pdf.loc[(pivot_pdf > 0).any(axis=1), (pivot_pdf > 0).any()]
    is_positive = (pivot_pdf > 0).to_numpy()
    totals = pivot_pdf.clip(lower=0).fillna(0).to_numpy()
    period_factors = np.ones(is_positive.shape[1])
    for _ in range(500):
        org_factors = totals.sum(axis=1) / (is_positive @ period_factors)
        period_factors = totals.sum(axis=0) / (org_factors @ is_positive)
    expected = [
        (
            pivot_pdf.index[i],
            pivot_pdf.columns[j],
            pytest.approx(org_factors[i] * period_factors[j], rel=1e-9),
        )
        for i, j in zip(*np.nonzero(pivot_pdf.isna().to_numpy()))
        if is_positive[i, :j].any() and is_positive[i, j:].any()
    ]
    assert (
        collect_sorted_rows(modelling.estimate_missing_admissions(spark, data_dir))
        == expected
    )


def test_imputation_handles_chain_of_minimally_overlapping_series(spark):
    period_factors = [1 + index % 5 for index in range(30)]
    chained_series = {
        f"C{i}": [...] * i + [7 ** (i % 7) * n for n in period_factors[i : i + 2]]
        for i in range(29)
    }
    disconnected_series = [...] * 40 + [3, 4]
    monthly_df = make_admissions_df(
        spark,
        ENDS=[6, *[...] * 28, 6 * period_factors[-1]],
        APART=disconnected_series,
        **chained_series,
    )
    estimates = [
        value for _, _, value in collect_sorted_rows(impute_missing_months(monthly_df))
    ]
    assert estimates == pytest.approx(
        [6 * factor for factor in period_factors[1:-1]], rel=1e-8
    )


def test_imputation_is_accurate_when_periods_exceed_solver_block_size(spark):
    period_factors = [1 + index * 7 % 13 for index in range(1500)]
    starts = range(0, 1500, 50)
    overlapping_series = {
        f"C{i}": [...] * i + [(i + 1) * n for n in period_factors[i : i + 150]]
        for i in starts
    }
    monthly_df = make_admissions_df(
        spark, ENDS=[6, *[...] * 1498, 6 * period_factors[-1]], **overlapping_series
    )
    estimates = [
        value for _, _, value in collect_sorted_rows(impute_missing_months(monthly_df))
    ]
    assert estimates == pytest.approx(
        [6 * factor for factor in period_factors[1:-1]], rel=1e-7
    )


def test_peer_group_features_match_pandas_reference(spark, data_dir):
    grouped = read_monthly(data_dir).drop(columns="period").groupby("org_code")
    sums = (
        grouped.sum()
        .assign(n=grouped.size())
        .eval("seen = att_type1 + att_type2 + att_other")
    )
    sums = sums[sums.seen > 0].eval(
        "slow = att_over4_type1 + att_over4_type2 + att_over4_other"
    )
    shares = sums[["att_type1", "slow", "total"]].div(sums.seen, axis=0).clip(0, 1)

    result = modelling.peer_groups(spark, data_dir).toPandas().sort_values("org_code")
    assert list(result.org_code) == list(sums.index)
    assert np.allclose(
        result[list(PROFILE_FEATURES)],
        np.column_stack([np.log(sums.seen / sums.n), shares]),
    )
    assert set(result.peer_group) <= set(range(6))


def compute_z_scores(profiles_pdf):
    return profiles_pdf[list(PROFILE_FEATURES)].transform(
        lambda x: (x - x.mean()) / x.std(ddof=0)
    )


def within_cluster_variance(z_scores, labels):
    return (
        ((z_scores - z_scores.groupby(labels).transform("mean")) ** 2).to_numpy().mean()
    )


def test_peer_groups_explain_most_of_the_variance(spark, sample_dir):
    result = modelling.peer_groups(spark, sample_dir).toPandas()
    assert within_cluster_variance(compute_z_scores(result), result.peer_group) < 0.2


def test_peer_groups_on_random_profiles_are_close_to_best_kmeans_restart(spark):
    rng = np.random.default_rng(0)
    rows = []
    for index, (size, *shares) in enumerate(rng.random((300, 4))):
        attendances = int(1000 * 50**size)
        type1, over_four_hours, admitted = (
            int(attendances * share) for share in shares
        )
        measures = dict(
            att_type1=type1, att_over4_type1=over_four_hours, emergency_type1=admitted
        )
        rows.append(
            report("2021-01", f"C{index}", att_other=attendances - type1, **measures)
        )
    result = assign_peer_groups(frame(spark, "monthly_data", rows)).toPandas()
    z_scores = compute_z_scores(result)

    def run_random_init_kmeans():
        centroids = z_scores.sample(6, random_state=rng).to_numpy()
        for _ in range(25):
            labels = (
                ((z_scores.to_numpy()[:, None] - centroids) ** 2)
                .sum(axis=2)
                .argmin(axis=1)
            )
            centroids = z_scores.groupby(labels).mean().to_numpy()
        return within_cluster_variance(z_scores, labels)

    best_variance = min(run_random_init_kmeans() for _ in range(50))
    assert within_cluster_variance(z_scores, result.peer_group) < 1.1 * best_variance


@pytest.mark.parametrize(
    "sizes, groups", [([5], [0]), ([5] * 3, [0] * 3), ([9, 2, 9], [1, 0, 1])]
)
def test_identical_profiles_share_a_peer_group(spark, sizes, groups):
    rows = [
        report("2021-01", f"C{index}", att_other=size)
        for index, size in enumerate(sizes)
    ]
    assignments_df = assign_peer_groups(frame(spark, "monthly_data", rows))
    assert [row[-1] for row in collect_sorted_rows(assignments_df)] == groups


def assert_good_peers(peers_df, totals):
    """Validate every peer row against exact correlations. ``totals`` has one column per org code.

    At least 90% of peers must reach the exact top-k correlation cutoff, with a tolerance of 0.02.
    """
    totals = totals.dropna(axis=1)
    corr_matrix = totals.loc[:, totals.nunique() > 1].corr()
    n_peers = min(5, len(corr_matrix) - 1)
    peers_pdf = peers_df.toPandas().sort_values(["org_code", "rank"])
    assert set(peers_pdf.org_code) == (set(corr_matrix.index) if n_peers else set())
    within_tolerance = []
    for code, org_peers in peers_pdf.groupby("org_code"):
        exact_correlations = corr_matrix[code].drop(code)
        assert list(org_peers["rank"]) == list(range(1, n_peers + 1))
        assert (
            org_peers.peer_code.is_unique
            and org_peers.correlation.is_monotonic_decreasing
        )
        assert np.allclose(
            org_peers.correlation, exact_correlations[org_peers.peer_code], atol=1e-9
        )
        within_tolerance += list(
            org_peers.correlation
            >= exact_correlations.nlargest(n_peers).iloc[-1] - 0.02
        )
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


@pytest.mark.parametrize("cell_size", [3, 20, similar_trends.CELL_SIZE])
def test_similar_trends_approximate_brute_force_search(spark, data_dir, cell_size):
    peers_df = similar_trends.find_similar_trends(
        TableReader(spark, data_dir).monthly, cell_size=cell_size
    )
    totals = read_monthly(data_dir).pivot(
        index="period", columns="org_code", values="total"
    )
    assert_good_peers(peers_df, totals)


@pytest.mark.parametrize("n_codes", [1, 3, 450])
def test_similar_trends_handle_noise_and_scaled_duplicates(spark, monkeypatch, n_codes):
    monkeypatch.setattr(similar_trends, "_TILE_SIDE", 25)
    noise = np.random.default_rng(0).integers(0, 100, (n_codes, 16))
    totals = {
        f"C{i}": (noise[i] if i % 3 else noise[0] * (i + 1)).tolist()
        for i in range(n_codes)
    }
    peers_df = similar_trends.find_similar_trends(
        make_admissions_df(spark, **totals), cell_size=40
    )
    assert_good_peers(peers_df, pd.DataFrame(totals))


def test_similarity_search_prunes_most_comparisons_on_low_rank_data(spark):
    rng = np.random.default_rng(0)
    signal = rng.normal(size=(4000, 3)) @ rng.normal(size=(3, 24))
    totals = pd.DataFrame((signal + rng.normal(0, 0.05, signal.shape)).T).rename(
        columns=str
    )
    unit_vectors = (totals - totals.mean()) / totals.std() / np.sqrt(23)
    vectors_df = spark.createDataFrame(
        list(unit_vectors.to_dict("list").items()), ["org_code", "shape"]
    )
    rounds = list(similar_trends.run_search_rounds(vectors_df, 5, cell_size=60))
    assert sum(result.n_comparisons for result in rounds) < 0.2 * 4000**2
    assert_good_peers(
        reduce(DataFrame.union, (result.peers for result in rounds)), totals
    )


def test_trends_across_mergers_preserve_row_counts_and_totals(spark, data_dir):
    monthly_pdf = read_monthly(data_dir)
    trends_pdf = modelling.trends_across_mergers(spark, data_dir).toPandas()
    assert (trends_pdf.n_codes.sum(), trends_pdf.emergency_sum.sum()) == (
        len(monthly_pdf),
        monthly_pdf.total.sum(),
    )


def test_approx_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    waits_pdf = read_monthly(data_dir).query("twelve_plus > 0")
    waits_by_period = {
        period: group.twelve_plus for period, group in waits_pdf.groupby("period")
    }
    percentile_rows = collect_sorted_rows(
        analysis.approx_wait_percentiles(spark, data_dir)
    )
    assert len(percentile_rows) == (
        5 * (len(waits_by_period) + 1) if waits_by_period else 0
    )
    for period, percentile, n, value in percentile_rows:
        values = waits_by_period.get(period, waits_pdf.twelve_plus)
        assert n == len(values) and value in set(values)
        assert (values < value).sum() <= (percentile + 1) * n / 100 + 1
        assert (values <= value).sum() >= (percentile - 1) * n / 100 - 1


def test_approx_long_wait_reach_is_close_to_exact_count(spark, data_dir):
    _, exact_rows = run_sql(EXACT_LONG_WAIT_REACH, data_dir)
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.03, abs=1)) for row in exact_rows
    ]
    assert (
        collect_sorted_rows(analysis.approx_long_wait_reach(spark, data_dir))
        == expected
    )
