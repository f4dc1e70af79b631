"""Tests for successor detection against synthetic mergers and the register of real successions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from care_trends.models import mergers
from care_trends.plans.loading import refresh_monthly_data, refresh_organisations
from care_trends.schema import MEASURES, MONTHLY_DATA
from care_trends.sources.tables import TableReader
from tests.support import frame, month, report, collect_sorted_rows, series


def run_successor_search(spark, org_names=None, **attendances):
    """Run successor detection on the given attendance series plus 40 constant background series."""
    attendances |= {f"STEADY{n}": [900] * 12 for n in range(40)}
    rows = [
        row
        for code, counts in attendances.items()
        for row in series(code, "att_other", counts)
    ]
    org_rows = [(code, None, name) for code, name in (org_names or {}).items()]
    return mergers.find_successors(
        frame(spark, "monthly_data", rows), frame(spark, "organisation", org_rows)
    )


@pytest.fixture(scope="module")
def merging_region(spark):
    """Return noisy seasonal hospital data and the successors detected in it.

    M1 merges into M2, which later merges into M3. OLD is recoded as NEW, and SHUT closes.
    """
    rng = np.random.default_rng(0)
    sizes = {f"C{n}": np.full(30, 500.0 * (n + 1)) for n in range(30)}
    months = np.arange(30)
    sizes["M1"] = 3000 * (months < 10)
    sizes["M2"] = (4000 + 3000 * (months >= 10)) * (months < 20)
    sizes["M3"] = 9000 + 7000 * (months >= 20)
    sizes["OLD"], sizes["NEW"] = 2000 * (months < 12), 2600 * (months >= 12)
    sizes["SHUT"] = 5000 * (months < 15)
    sizes["SPIKE"] = 5000 + 5000 * (months == 15)
    sizes["FAR"] = 5000 + 5000 * (months >= 15)
    sizes["SKIPS"] = 800 * (months < 29)
    rows = []
    for code, size in sizes.items():
        attendances = size * np.exp(
            0.1 * np.sin(months * np.pi / 6) + rng.normal(0, 0.02, 30)
        )
        rows += [
            report(
                month(i),
                code,
                att_type1=int(n),
                att_other=0,
                emergency_type1=int(n / 4),
            )
            for i, n in enumerate(attendances)
            if n
        ]
    org_rows = [
        (
            code,
            "FAR" if code == "FAR" else "HOME",
            "SAME" if code in ("OLD", "NEW") else code,
        )
        for code in sizes
    ]
    monthly_df = frame(spark, "monthly_data", rows)
    return monthly_df, mergers.find_successors(
        monthly_df, frame(spark, "organisation", org_rows)
    )


def test_detects_mergers_and_ignores_spikes_and_other_regions(merging_region):
    _, successors_df = merging_region
    assert collect_sorted_rows(
        successors_df, "org_code", "outcome", "successor_code", "from_period"
    ) == [
        ("M1", "merged", "M2", month(10)),
        ("M2", "merged", "M3", month(20)),
        ("OLD", "recoded", "NEW", month(12)),
        ("SHUT", "closed", None, None),
    ]


def test_identical_mergers_get_distinct_successors_and_are_marked_ambiguous(spark):
    rows = [row for n in range(40) for row in series(f"C{n}", "att_other", [900] * 12)]
    for n in (1, 2):
        rows += series(f"GONE{n}", "att_other", [3000] * 6)
        rows += series(f"HEIR{n}", "att_other", [4000] * 6 + [...] + [7000] * 5)
    successors_df = mergers.find_successors(
        frame(spark, "monthly_data", rows), frame(spark, "organisation", [])
    )
    assert collect_sorted_rows(successors_df, "successor_code", "n_candidates") == [
        ("HEIR1", 2),
        ("HEIR2", 2),
    ]


def test_chained_mergers_roll_up_into_one_stable_series(merging_region):
    monthly_df, successors_df = merging_region
    trends_pdf = mergers.series_across_mergers(monthly_df, successors_df).toPandas()
    merged_pdf = trends_pdf[trends_pdf.org_code == "M3"].sort_values("period")
    assert list(merged_pdf.n_codes) == [3] * 10 + [2] * 10 + [1] * 10
    assert merged_pdf.emergency_sum.between(3400, 4700).all()
    assert not {"M1", "M2", "OLD"} & set(trends_pdf.org_code)


def test_closure_falls_back_to_second_candidate_when_first_is_taken(spark):
    closures = {f"GONE{n}": [3000] * 6 for n in (1, 2, 3)}
    candidates = {"SMALL": [4000] * 6 + [7000] * 6, "BIG": [8000] * 6 + [11000] * 6}
    successors_df = run_successor_search(spark, **candidates, **closures)
    assert collect_sorted_rows(
        successors_df, "successor_code", "n_candidates", "is_doubtful"
    ) == [
        (None, 2, None),
        ("BIG", 2, True),
        ("SMALL", 2, True),
    ]


def test_recoding_matches_on_name_and_similar_size(spark):
    old = {"HUGE": [50_000] * 6, "LARGE": [20_000] * 6}
    new = {"A_TINY": [...] * 6 + [40] * 6, "B_LARGE": [...] * 6 + [20_500] * 6}
    successors_df = run_successor_search(
        spark, dict.fromkeys(old | new, "CLINIC"), **old, **new
    )
    assert collect_sorted_rows(
        successors_df, "org_code", "outcome", "successor_code", "is_doubtful"
    ) == [
        ("HUGE", "closed", None, None),
        ("LARGE", "recoded", "B_LARGE", False),
    ]


def test_low_confidence_link_flags_dependent_months(spark):
    rows = series("OLD", "twelve_plus", [1]) + series("NEW", "twelve_plus", [2, 3])
    link_df = spark.createDataFrame(
        [{"org_code": "OLD", "successor_code": "NEW", "confidence": 0.3}]
    )
    trends_df = mergers.series_across_mergers(
        frame(spark, "monthly_data", rows), link_df
    )
    assert collect_sorted_rows(
        trends_df, "period", "twelve_plus", "confidence", "is_doubtful"
    ) == [
        (month(0), 3, 0.3, True),
        (month(1), 3, 1, False),
    ]


def test_detects_mergers_injected_into_larger_sample(spark, larger_dir):
    monthly_pdf = pd.read_parquet(f"{larger_dir}/monthly_data.parquet")
    attendances = (
        monthly_pdf[["att_type1", "att_type2", "att_other"]]
        .sum(axis=1)
        .groupby(monthly_pdf.org_code)
    )
    sizes = attendances.median()[
        attendances.size() >= monthly_pdf.period.nunique() - 2
    ].rename("usual")
    orgs_pdf = pd.read_parquet(f"{larger_dir}/organisation.parquet").merge(
        sizes, on="org_code"
    )
    rng, injected = np.random.default_rng(0), {}
    for _, region_pdf in orgs_pdf.sort_values("usual").groupby("parent_org"):
        injected |= zip(region_pdf.org_code[::8], region_pdf.org_code[20::8])
    for predecessor, successor in injected.items():
        from_period = month(rng.integers(0, 30))
        monthly_pdf.loc[
            (monthly_pdf.org_code == predecessor) & (monthly_pdf.period >= from_period),
            "org_code",
        ] = successor
    merged_pdf = (
        monthly_pdf.groupby(["period", "org_code"])[list(MEASURES)]
        .sum(min_count=1)
        .astype("Int64")
    )
    monthly_df = spark.createDataFrame(
        pa.Table.from_pandas(merged_pdf.reset_index()), MONTHLY_DATA
    )

    links_pdf = mergers.find_successors(
        monthly_df, TableReader(spark, larger_dir).organisation
    ).toPandas()
    links_pdf = links_pdf[links_pdf.org_code.isin(injected)].dropna(
        subset="successor_code"
    )
    is_correct = links_pdf.successor_code == links_pdf.org_code.map(injected)
    assert len(injected) > 300 and is_correct.sum() > 0.8 * len(injected)
    assert (
        is_correct.mean() > 0.9
        and is_correct[~links_pdf.is_doubtful.astype(bool)].mean() > 0.95
    )


def test_detected_successors_match_register(spark, larger_dir):
    tables = (
        query(spark, larger_dir)
        for query in (refresh_monthly_data, refresh_organisations)
    )
    successors_df = mergers.find_successors(*(table.drop("is_new") for table in tables))
    confident_pdf = successors_df.where(
        "NOT is_doubtful AND from_period >= '2024-01'"
    ).toPandas()
    closed_pdf = successors_df.where("last_period >= '2023-12'").toPandas()
    notices_pdf = pd.read_parquet(f"{larger_dir}/successions.parquet").sort_values(
        "notice_id"
    )
    register = dict(zip(notices_pdf.org_code, notices_pdf.successor_code))
    assert (
        len(confident_pdf) > 40
        and (
            confident_pdf.successor_code == confident_pdf.org_code.map(register)
        ).mean()
        > 0.8
    )
    expected_successors = closed_pdf.org_code.map(register)
    has_successor = expected_successors.notna() & (
        expected_successors != closed_pdf.org_code
    )
    assert (closed_pdf.successor_code == expected_successors)[
        has_successor
    ].mean() > 0.35
