"""Tests for parsing release lines. The malformed lines are synthetic."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from care_trends.functions.csv_text import format_record, split_fields
from care_trends.operators.lines import parse_lines
from tests.support import frame, make_release_line


def parse_texts(spark, texts, *columns):
    lines_df = frame(
        spark, "release_lines", [(1, n, text) for n, text in enumerate(texts, start=2)]
    )
    rows = sorted(parse_lines(lines_df).select("line_no", *columns).collect())
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def test_lines_are_classified_by_first_matching_rule(spark):
    kind_by_line = {
        None: "blank",
        "  ": "blank",
        "\t": "malformed",
        "TOTAL": "total",
        '"TOTAL",1,"open': "total",
        make_release_line("2024-08", "A", period_raw="TOTAL"): "total",
        make_release_line("2024-08", "A", period_raw="Total"): "malformed",
        make_release_line("2024-08", "TOTAL"): "valid",
    }
    assert parse_texts(spark, kind_by_line, "kind") == list(kind_by_line.values())


def test_first_line_is_always_treated_as_header(spark):
    lines_df = frame(
        spark, "release_lines", [(1, 1, make_release_line("2024-08", "A"))]
    )
    assert parse_lines(lines_df).first().kind == "header"


def test_parses_period_labels(spark):
    period_by_label = {
        "EDRet-AUGUST-2020": "2020-08",
        "x-december-2024-v2": "2024-12",
        "-mAy-0001": "0001-05",
        "EDRet-AUG-2020": None,
        "EDRet-AUGUST-20": None,
        "EDRet-AUGUST-2020 ": None,
        "EDRet-AUGUST-٢٠٢٠": None,
        "EDRet-auguſt-2020": None,
        "ED-Ret-AUGUST-2020": None,
        "AUGUST-2020": None,
    }
    texts = [
        make_release_line("2024-01", "A", period_raw=label) for label in period_by_label
    ]
    assert parse_texts(spark, texts, "period") == list(period_by_label.values())


def test_parses_integer_and_blank_measures(spark):
    value_by_text = {
        "": None,
        '" "': None,
        "12.0": 12,
        '" +012.0 "': 12,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    texts = [
        make_release_line("2024-01", "A", twelve_plus=text) for text in value_by_text
    ]
    assert parse_texts(spark, texts, "kind", "twelve_plus") == [
        ("valid", n) for n in value_by_text.values()
    ]


def test_rejects_invalid_measures(spark):
    invalid_values = [
        "12.5",
        "12.00",
        '"1,234"',
        "1e3",
        "n/a",
        "-",
        "\t1",
        "1 ",
        "１",
        str(2**63),
    ]
    texts = [
        make_release_line("2024-01", "A", att_other=text, twelve_plus=text)
        for text in invalid_values
    ]
    assert set(parse_texts(spark, texts, "reason", "bad_measure")) == {
        ("measure", "att_other")
    }


def test_rejection_reason_is_first_failed_check(spark):
    reason_by_line = {
        make_release_line("2024-01", "", period_raw="soon", att_type1="x")
        + ",": "width",
        make_release_line("2024-01", "A", 'HALF "QUOTED"'): "width",
        make_release_line("2024-01", "", period_raw="soon", att_type1="x"): "period",
        make_release_line("2024-01", '""', att_type1="x"): "code",
    }
    assert parse_texts(spark, reason_by_line, "reason", "bad_measure") == [
        (r, None) for r in reason_by_line.values()
    ]


def test_long_quoted_field_is_not_truncated(spark):
    text = make_release_line("2024-01", "A", '"' + 'a,""' * 200_000 + '"')
    assert parse_texts(spark, [text], "org_name") == ['a,"' * 200_000]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.text(' ,"\\\r\n#é\0a')] * 3), min_size=30, max_size=60))
def test_records_match_stdlib_csv_and_round_trip(spark, rows):
    record_col = format_record(col("org_code"), col("parent_org"), col("org_name"))
    results = (
        frame(spark, "organisation", rows)
        .select(record_col, split_fields(record_col))
        .collect()
    )
    for values, (text, fields) in zip(rows, results, strict=True):
        expected = io.StringIO()
        csv.writer(expected).writerow(values)
        assert text + "\r\n" == expected.getvalue()
        assert tuple(fields) == values
