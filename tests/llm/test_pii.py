"""Test the base PII rules against reference regexes, and bootstrapping on synthetic identifiers.

All addresses, numbers and credentials here are made up for the tests.
"""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from care_trends.llm import pii_contexts, pii_values, queries
from care_trends.llm.pii import (
    BootstrapConfig,
    extract_personal_data,
    redact_personal_data,
)
from care_trends.llm.pii_rules import mentions, find_seed_spans
from tests.llm.corpus import documents, sort_rows, generate_text, write_table
from tests.support import collect_sorted_rows

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"a_.@-+ (0é",
    "b.c",
    "255",
    "256",
    "1.2.3",
    "555 0100",
    "+1",
    CARD_NUMBER,
    "4111 1111",
]


def extract_digits(match):
    return [int(digit) for digit in re.sub("[^0-9]", "", match)]


def passes_luhn(digits):
    doubled = [
        (2 * n - 9 * (n > 4)) if i % 2 else n for i, n in enumerate(reversed(digits))
    ]
    return sum(doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}


@settings(deadline=None, max_examples=1500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seed_spans_match_reference_regexes(text):
    assert list(find_seed_spans(text)) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "token="])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    mentions(unit * 100_000 + " @")
    assert time.process_time() - start_time < 5


def test_spans_are_counted_sorted_and_hashed(spark, tmp_path):
    text = f"\U0001f600 1.2.3.4@a.example {CARD_NUMBER}, {CARD_NUMBER[:-1]}2, +1 (555) 010-0199"
    text += " token=abcdef123456"
    base_spans = "email:2:19,ip:2:9,card:20:36,phone:56:73"
    pii_result = (
        1,
        1,
        1,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},secret:80:92",
    )
    empty_result = (0, 0, 0, 0, hashlib.sha256().hexdigest(), "")
    cases = [
        (1, text, pii_result),
        (1, "", empty_result),
        (None, text, pii_result),
        (2, None, empty_result),
    ] * 2
    data_dir = write_table(
        tmp_path, [(doc_id, text, None) for doc_id, text, _ in cases]
    )
    expected = sort_rows((doc_id, *result) for doc_id, _, result in cases)
    assert collect_sorted_rows(queries.personal_data_spans(spark, data_dir)) == expected


@pytest.fixture(scope="module")
def planted(spark):
    """Build a corpus where emails bootstrap handles, and handles bootstrap patient numbers.

    The remaining values have no reliable context pattern and should not be extracted.
    """
    lines = [f"Reach-me: user{n}@mail.example" for n in range(30)]
    lines += [f"Reach-me: @handle{n}" for n in range(20)]
    lines += [f"known-as @handle{n}" for n in range(20)]
    lines += [f"known-as MRN-{n:05d}" for n in range(3)] + ["seen with mrn-00001."]
    lines += [f"order-no {n}-2024-A" for n in range(30)]
    lines += [f"th user{n}@mail.example" for n in range(30)] + ["th model-9000"]
    lines += ["copied-cue user1@mail.example"] * 30 + ["copied-cue part-4711"]
    texts = [
        f"{generate_text(n, 40)} {line} {generate_text(-n, 40)}"
        for n, line in enumerate(lines, start=1)
    ]
    return documents(spark, [(n, text, "en") for n, text in enumerate(texts)])


def collect_identifiers(docs, extraction):
    annotated_rows = collect_sorted_rows(extraction.attach(docs), "text", "spans")
    return {
        text[start:end]
        for text, spans in annotated_rows
        for start, kind, end in spans
        if kind == "identifier"
    }


def test_high_confidence_patterns_discover_identifiers_iteratively(planted):
    handles = {f"@handle{n}" for n in range(20)}
    extraction = extract_personal_data(planted)
    patient_numbers = {"MRN-00000", "MRN-00001", "MRN-00002", "mrn-00001"}
    assert collect_identifiers(planted, extraction) == handles | patient_numbers
    confidence = dict(collect_sorted_rows(extraction.patterns))
    assert 0.7 < confidence["known-as _"] < 1 and "th _" not in confidence
    single_round = extract_personal_data(planted, rules=BootstrapConfig(max_rounds=1))
    assert collect_identifiers(planted, single_round) == handles


def test_long_pattern_chain_converges_or_logs_max_rounds(spark, caplog):
    values_by_hop = [[f"user{n}@mail.example" for n in range(60)]]
    values_by_hop += [[f"case-{hop}-{n}" for n in range(60)] for hop in range(11)]
    texts = [
        f"cue-{'x' * n}: {value}"
        for n in range(11)
        for value in values_by_hop[n] + values_by_hop[n + 1]
    ]
    docs = documents(spark, [(n, text, "en") for n, text in enumerate(texts)])
    assert collect_identifiers(docs, extract_personal_data(docs)) == set().union(
        *values_by_hop[1:]
    )
    assert "max_rounds" not in caplog.text
    extract_personal_data(docs, rules=BootstrapConfig(max_rounds=1))
    assert "max_rounds=1" in caplog.text


def test_known_values_are_used_as_seeds(spark, planted, monkeypatch):
    monkeypatch.setattr(pii_contexts, "_FILTER_BITS", 6)
    known_df = spark.createDataFrame(
        [(f"{n}-2024-a",) for n in range(10)] + [(None,)], "value string"
    )
    identifiers = collect_identifiers(planted, extract_personal_data(planted, known_df))
    assert {
        f"{n}-2024-A" for n in range(30)
    } < identifiers and "model-9000" not in identifiers


def test_redacts_identifiers_without_digits_or_with_spaces(spark):
    cases = {f"Reach-me: user{n}@mail.example": "Reach-me: <EMAIL>" for n in range(40)}
    cases |= {
        "Reach-me: QuietOtter.": "Reach-me: <IDENTIFIER>.",
        "ask (quietotter), not quietotters": "ask (<IDENTIFIER>), not quietotters",
        "Reach-me: 943 476 5919 today": "Reach-me: <IDENTIFIER> today",
        "Reach-me: the desk": "Reach-me: the desk",
        "the " * 20: "the " * 20,
        "seen by Ann Example's aide, bob": "seen by <IDENTIFIER>'s aide, <IDENTIFIER>",
        'Password = "correcthorsebatterystaple"': 'Password = "<SECRET>"',
    }
    docs = documents(spark, [(n, text, "en") for n, text in enumerate(cases)])
    known_df = spark.createDataFrame(
        [("ann example",), ("Bob",), ("",)], "value string"
    )
    redacted_df = redact_personal_data(docs, known_df)
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_value_with_common_prefix_only_scans_documents_with_its_first_word(
    spark, monkeypatch
):
    n_scanned = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(pii_values, "mentions", lambda _: n_scanned.add(1) or [])
    texts = [
        "é (The-Otter), the-otters",
        "to the é!",
        *(f"the end of the-{n}" for n in range(50)),
    ]
    docs = documents(
        spark, [(n, text, "en") for n, text in enumerate([*texts, "", None])]
    )
    values_df = spark.createDataFrame([("the-otter",), ("the é",)], "value string")
    mentions_df = pii_values.find_value_mentions(docs, values_df)
    assert collect_sorted_rows(mentions_df, "doc_id", "start", "end") == [
        (0, 3, 12),
        (1, 3, 8),
    ]
    assert n_scanned.value == 2


def test_redaction_only_replaces_pii_spans(spark, rows):
    pii_rows = [(5000, f"é 1.2.3.4@a.example, {CARD_NUMBER}.", "en")] * 2
    docs = documents(spark, rows + pii_rows).selectExpr("*", "-1L AS n_chars")
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    expected = [(*row, -1) for row in rows] + [
        (5000, "é <EMAIL>, <CARD>.", "en", 18)
    ] * 2
    assert collect_sorted_rows(
        redacted_df, "doc_id", "text", "lang", "n_chars"
    ) == sort_rows(expected)
