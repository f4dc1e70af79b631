"""Scalability tests: balanced tasks, scan pruning and no unbounded joins."""

import random
import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from care_trends.operators import lineage
from care_trends.operators.cohorts import EMERGENCY_LEADERBOARD
from care_trends.operators.joins import hot_keys, lookup_join, salted_join
from care_trends.operators.places import add_row_number, join_by_position
from care_trends.operators.ranking import top_trend
from care_trends.plans import analysis, releases, steps, trends
from care_trends.plans.catalog import named_queries
from care_trends.session import settings
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    frame,
    report,
    collect_sorted_rows,
)
from tests.test_queries_against_sql import get_reference_sql


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.fixture
def labels(spark):
    return spark.range(-1, 20_000).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS label"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, skewed, labels, how
):
    expected_df = skewed.join(labels, skewed.key.eqNullSafe(labels.key), how)
    with settings(spark, LARGE_TABLE_CONF):
        salted_df = salted_join(
            skewed, labels, ["key"], how, hot_keys(skewed, ["key"], 100)
        )
        rows = collect_sorted_rows(salted_df, "id", "label", spark_partition_id())
    assert [row[:2] for row in rows] == collect_sorted_rows(expected_df, "id", "label")
    partition_ids = [row[2] for row in rows]
    assert max(map(partition_ids.count, range(13))) < 2 * len(rows) / 13


def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, skewed, labels, capsys
):
    with settings(spark, LARGE_TABLE_CONF):
        broadcast_df = lookup_join(skewed, labels, ["key"])
        sort_merge_df = lookup_join(skewed, labels, ["key"], broadcast_bytes=1000)
        assert "SortMergeJoin" not in get_query_plan(broadcast_df, capsys)
        assert "SortMergeJoin" in get_query_plan(sort_merge_df, capsys)
        assert collect_sorted_rows(broadcast_df) == collect_sorted_rows(sort_merge_df)


def test_hot_keys_are_bounded_by_partition_count_and_include_all_skewed_keys(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id % 20000) AS key")
    with settings(spark, LARGE_TABLE_CONF):
        assert collect_sorted_rows(hot_keys(df, ["key"], rows_per_slice=1)) == [
            (-1, 35)
        ]


def test_add_row_number_is_exact_and_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, LARGE_TABLE_CONF):
        numbered_df = add_row_number(skewed, ["key"], col("id"))
        rows = collect_sorted_rows(numbered_df, "id", "place", spark_partition_id())
    assert [row[:2] for row in rows] == [
        (n, 0 if n % 3 == 1 else n // 3) for n in range(30_000)
    ]
    assert len({partition_id for n, _, partition_id in rows if n % 3 == 0}) > 2


def test_join_by_position_matches_hot_key_rows_in_order(spark):
    left_df = spark.range(150_000).selectExpr("CAST(NULL AS INT) AS key", "id AS up")
    right_df = spark.range(150_010).selectExpr("CAST(NULL AS INT) AS key", "id AS down")
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = join_by_position(
            left_df, right_df, ["key"], col("up"), -col("down")
        )
        partition_counts = collect_sorted_rows(
            joined_df.groupBy(spark_partition_id(), expr("up + down")).count()
        )
    assert {total for _, total, _ in partition_counts} == {150_009}
    assert (
        sum(n for *_, n in partition_counts) == 150_000
        and max(n for *_, n in partition_counts) < 15_000
    )


def test_lineage_handles_long_chain_and_high_frequency_name(spark, monkeypatch):
    codes = random.Random(0).sample([f"C{n:04d}" for n in range(1500)], 1500)
    chained_codes = codes[:1000]
    same_name_codes = codes[1000:]
    rows = [
        (code, "R", f"NAME {n + offset}")
        for n, code in enumerate(chained_codes)
        for offset in (0, 1)
    ]
    rows += [(code, "R", "CLINIC") for code in same_name_codes]
    rows += [("X", None, "CLINIC"), ("Y", None, "CLINIC"), ("Z", "R ", "CLINIC")]

    iteration_spy = Mock(wraps=lineage._lowest_hash_neighbour)
    monkeypatch.setattr(lineage, "_lowest_hash_neighbour", iteration_spy)
    lineages_df = lineage.build_code_lineages(frame(spark, "organisation", rows))
    assert collect_sorted_rows(lineages_df) == sorted(
        (code, min(group), len(group))
        for group in (chained_codes, same_name_codes, ["X"], ["Y"], ["Z"])
        for code in group
    )
    assert iteration_spy.call_count < 25


def test_organisation_trend_pushes_down_filter_and_prunes_columns(
    spark, sample_dir, capsys
):
    plan = get_query_plan(trends.org_long_wait_trend(spark, sample_dir, "ABC"), capsys)
    assert "EqualTo(org_code,ABC)" in plan
    assert (
        "ReadSchema: struct<period:string,org_code:string,twelve_plus:bigint>" in plan
    )


def test_top_five_ranking_shuffles_only_aggregates(spark, sample_dir, capsys):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_query_plan(steps.top_by_emergency_total(spark, sample_dir), capsys)
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )
    assert shuffle_inputs and not any(
        "period" in columns and "org_code" in columns for columns in shuffle_inputs
    )
    assert "TakeOrderedAndProject" in plan and "att_type1" not in plan


def test_top_trend_pushes_down_ranked_codes(spark, sample_dir, capsys):
    assert "In(org_code" in get_query_plan(
        trends.top_emergency_trend(spark, sample_dir), capsys
    )


def test_top_trend_supports_n_above_pushdown_limit(spark):
    codes = [f"C{n:04d}" for n in range(2600)]
    rows = [
        report(p, code, emergency_type1=n) for n, code in enumerate(codes) for p in "ba"
    ]
    tables = frame(spark, "monthly_data", rows), frame(
        spark, "organisation", list(zip(codes))
    )
    trend_rows = top_trend(*tables, EMERGENCY_LEADERBOARD, n=2500).collect()
    expected = [
        (rank, codes[-rank], period) for rank in range(1, 2501) for period in "ab"
    ]
    assert [(row.rank, row.org_code, row.period) for row in trend_rows] == expected


def test_grouped_rankings_apply_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(
        trends.top_organisations_per_measure(spark, sample_dir), capsys
    )
    assert "row_number(), 5, Partial" in plan


def test_lines_are_pruned_by_file_split_once_and_partially_aggregated(
    spark, sample_dir, capsys
):
    for query in (steps.new_monthly_data, releases.ignored_revisions):
        plan = get_query_plan(query(spark, sample_dir), capsys)
        assert "In(file_id" in plan and "partial_min_by" in plan
        assert plan.count("split(line_text") == 1


def test_store_read_prunes_partitions_by_period(spark, store, capsys):
    store.append_monthly(frame(spark, "monthly_data", [report("2021-01", "A")]))
    assert re.search(
        r"PartitionFilters: .*2021-02",
        get_query_plan(store.monthly_in(["2021-02"]), capsys),
    )


@pytest.mark.parametrize("module", [analysis, steps, trends])
def test_reports_avoid_cross_joins_and_python_udfs(spark, awkward_dir, capsys, module):
    for name, query in named_queries().items():
        if query.__module__ == module.__name__:
            plan = get_query_plan(query(spark, awkward_dir), capsys)
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|EvalPython", plan
            ), name


@pytest.mark.parametrize(
    "name",
    [
        "backfill_releases",
        "upsert_revised_figures",
        "export_code_list",
        "answer_trend_requests",
        "top_emergency_trend_by_name",
        "store_integrity_audit",
        "monthly_wait_league",
        "organisation_lineage",
    ],
)
def test_results_do_not_depend_on_partitioning(spark, awkward_dir, name):
    with settings(spark, LARGE_TABLE_CONF):
        assert_matches_sql(
            named_queries()[name](spark, awkward_dir),
            get_reference_sql(name),
            awkward_dir,
        )
