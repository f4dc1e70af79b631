"""Small test tables that satisfy their key constraints but are otherwise full of edge cases.

All names, values and malformed lines are synthetic.
"""

import random
from datetime import datetime, timedelta

from care_trends.plans.defaults import ORG_CODE
from care_trends.schema import MEASURES
from tests.support import HEADER, label, month, path_of, report, write_tables

CODES = [
    ORG_CODE,
    ORG_CODE.lower(),
    f"{ORG_CODE} ",
    "007",
    "7",
    "#1",
    " ",
    "",
    "A,B",
    'Q"T',
]
CODES += ["null", "é", "é", "Ａ", "\U0001f3e5", *(f"C{n:02d}" for n in range(15))]
PARENTS = ["NORTH ", "NORTH", "SOUTH, EAST", "", None]
NAMES = [
    "TWIN",
    "twin",
    " PADDED ",
    'THE "MILL", EAST',
    "BACK\\",
    '\\"',
    "診療所",
    "",
    None,
]
NAMES += ['LONG "", ' * 2000, *(f"UNIT {n}" for n in range(40))]
MULTILINE_NAMES = ["TWO\nLINES", "TWO\r\nLINES", "RETURN\r"]
MALFORMED_PERIODS = [
    "",
    "n/a",
    "2021-13",
    "2021-3",
    " 2021-04",
    "2021-05 ",
    "2021/06",
    "2021-07\n",
]
VALID_MEASURES = [
    "",
    " ",
    '""',
    " 4 ",
    "+3",
    "-2",
    "007",
    "12.0",
    '"5"',
    '" -6.0 "',
    "0" * 25 + "1",
]
INVALID_MEASURES = [
    "n/a",
    "1.5",
    "1.00",
    "1.",
    ".0",
    "1e3",
    "-",
    '"1,234"',
    "\t3",
    "1 2",
    "٣",
    "9" * 19,
]
EDGE_CASE_LABELS = [
    "",
    "X-AUG-2024",
    "X-May-24",
    "X-May-20245",
    "May-2024",
    "X-May -2024",
    "Total",
]
EDGE_CASE_LABELS += [
    "-may-2024",
    "X-mAy-2024-v2-",
    '"X,Y-May-2024"',
    "X-May-0000",
    "﻿X-May-2024",
]
MALFORMED_LINES = [None, "", "   ", "\t", "<html>", "," * 21]
MALFORMED_LINES += ["TOTAL", '"TOTAL"', 'TOTAL,"open', "TOTAL ,1"]


def write_empty_tables(folder):
    return write_tables(folder)


def write_edge_case_tables(folder, seed):
    rng = random.Random(seed)
    files = _generate_release_files(rng)
    return write_tables(
        folder,
        organisation=_generate_organisations(rng),
        monthly_data=_generate_monthly_data(rng),
        release_files=files,
        release_lines=_generate_release_lines(rng, files),
        trend_requests=_generate_trend_requests(rng),
    )


def _generate_organisations(rng):
    codes = [code for code in CODES if code not in ("C01", "C02")] + ["SILENT"]
    names = MULTILINE_NAMES + [rng.choice(NAMES[:11]) for _ in codes]
    return [(code, rng.choice(PARENTS), name) for code, name in zip(codes, names)]


def _generate_monthly_data(rng):
    periods = [
        month(index, "2021-11") for index in range(26) if index != 9
    ] + MALFORMED_PERIODS
    rows = []
    for code in CODES:
        report_probability = rng.choice([1, 1, 1, 0.9, 0.5, 0.05])
        measure_values = rng.choice(
            [[0], [4], [0, 1, 2], [None, -3, 0, 5, 9], range(90, 110)]
        )
        wait_values = rng.choice(
            [[3], [1, 2, 3], [None, -1, 0, 1, 7], [None], range(1, 5000)]
        )
        for period in periods:
            if rng.random() >= report_probability:
                continue
            measures = {name: rng.choice(measure_values) for name in MEASURES}
            measures["twelve_plus"] = rng.choice(
                [0, None] if period == "2022-03" else wait_values
            )
            if rng.random() < 0.03:
                measures["emergency_type1"] = 5000
            is_blank = report_probability < 1 and rng.random() < 0.1
            rows.append(report(period, code, **({} if is_blank else measures)))
    rng.shuffle(rows)
    return rows


def _generate_release_files(rng):
    midnight = datetime(2026, 9, 15)
    versions = [
        (path_of("2020-07"), 200, datetime(2021, 1, 1)),
        (path_of("2020-08"), 200, datetime(2021, 1, 1)),
        (path_of("2020-09"), 200, datetime(2021, 1, 1)),
        (path_of("2026-08"), 200, midnight - timedelta(microseconds=1)),
        (path_of("2026-08"), 200, midnight),
        (path_of("2026-09"), 200, datetime(2024, 1, 1)),
        (path_of("2025-03"), 200, datetime(2024, 1, 1)),
        (path_of("2024-05").lower(), 200, datetime(2024, 6, 1)),
        ("../else where/notes[1].csv", 200, datetime(2024, 6, 1)),
    ]
    for _ in range(22):
        path = path_of(month(rng.randrange(8), "2023-09"))
        landed_at = datetime(2023, 12, 15) + timedelta(days=rng.randrange(400))
        versions.append((path, rng.choice([200] * 6 + [206, 404, None]), landed_at))
    return [(95 + index, *version) for index, version in enumerate(versions)]


def _generate_release_lines(rng, files):
    rows = []
    for index, (file_id, *_) in enumerate(files):
        is_clean = index < 3 or rng.random() < 0.2
        n_lines = (
            0 if index == 2 else rng.choice([0, 1, 60, 60, 60] if index > 8 else [60])
        )
        line_no = rng.choice([1, 1, 1, 2])
        for _ in range(n_lines):
            is_header = line_no == 1 and rng.random() < 0.7
            rows.append(
                (
                    file_id,
                    line_no,
                    HEADER if is_header else _generate_line(rng, is_clean),
                )
            )
            line_no += rng.choice([1, 1, 1, 7])
    rng.shuffle(rows)
    return rows


def _generate_line(rng, is_clean):
    code = rng.choice(
        [code for code in CODES if code] + ["NEW1", "NEW2"] + [ORG_CODE] * 12
    )
    name = rng.choice(NAMES) if rng.random() < 0.15 else f"HOME OF {code}"
    text_fields = [code, rng.choice(PARENTS) if rng.random() < 0.5 else "WEST", name]
    fields = [
        label(month(rng.randrange(4), "2023-11")),
        *(_quote_csv_field(rng, t) for t in text_fields),
    ]
    measure_values = rng.choice([["0"], ["1", "2"], VALID_MEASURES])
    fields += [rng.choice(measure_values) for _ in MEASURES]
    corruption_type = None if is_clean else rng.randrange(24)
    if corruption_type == 0:
        return rng.choice(MALFORMED_LINES)
    if corruption_type == 1:
        fields[0] = rng.choice(EDGE_CASE_LABELS)
    elif corruption_type == 2:
        fields[1] = rng.choice(["", '""'])
    elif corruption_type == 3:
        fields[3] = rng.choice(['"open', 'in"side', '"closed"late', ' "spaced"'])
    elif corruption_type == 4:
        fields = rng.choice([fields[:-1], [*fields, ""]])
    if corruption_type in (5, 6):
        fields[0] = rng.choice(["TOTAL", '"TOTAL"'])
    if corruption_type in (6, 7, 8):
        for _ in range(2):
            fields[rng.randrange(4, 22)] = rng.choice(INVALID_MEASURES)
    return ",".join(fields)


def _quote_csv_field(rng, text):
    text = text or ""
    needs_quotes = "," in text or '"' in text or rng.random() < 0.05
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_trend_requests(rng):
    user_inputs = [*CODES, "SILENT", "UNKNOWN", "TWIN", None] + [ORG_CODE] * 15
    options = ["3", "3", "4", "4", "1", "0", "3 ", "03", None]
    requests = [
        (
            request_id,
            datetime(2026, 1, 1) + timedelta(days=rng.randrange(60)),
            rng.choice(options),
            rng.choice(user_inputs),
        )
        for request_id in range(300)
    ]
    return requests + rng.sample(requests, 60)
