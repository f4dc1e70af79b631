"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    """n text_hash own_hash found_id prediction spans kept turn place block language
    fingerprint payload content record_id SCORE odd.name""".split()
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ung ein ich keit ü ß zu au ber ge tz".split(),
    "ru": "ст но то на ен ов ни ра во ко ли ы".split(),
}


def generate_text(seed, n_words, lang="en"):
    """Generate sentences of synthetic words, in which a few short words are very frequent."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    words, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [16, 2, 1, 1])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).rstrip()


def generate_document_rows(n):
    languages = list(SYLLABLES)
    return [
        (i, generate_text(i, 80 + 7 * (i % 40), languages[i % 3]), languages[i % 3])
        for i in range(n)
    ]


EDGE_CASE_ROWS = [
    (1001, None, "en"),
    (1002, "", None),
    (1003, " \t\n\x0b\x0c\r ", "de"),
    (1004, "One", "en"),
    (1005, " Two  WORDS\n", "en"),
    (1006, "12 34 -- !! #*$%&|<>", None),
    (
        1007,
        "ÉCOLE İstanbul a\u00a0b\u2003c \U0001f600\U0001f600 日本語 \x00 \x1c \u2581x",
        "de",
    ),
    (1008, "a b c a b c d\nsame line\n\n \nsame line\n \nsame line ", "en"),
    (1009, "again " * 300, "en"),
    (1010, "x" * 5000, "en"),
    (1011, generate_text("long", 30_000), "en"),
    (None, generate_text("no id", 90), "en"),
    (None, generate_text("no id either", 90), None),
    *[(1012, generate_text("repeated row", 90), "en")] * 3,
    (1012, generate_text("repeated id", 90), "en"),
    (-(2**62), generate_text("copy", 90), "en"),
    (2**62 + 1, generate_text("copy", 90), "en"),
]


def table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame from the rows and add ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(table(rows, schema)).repartition(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_table(folder, rows, name="documents"):
    pq.write_table(
        table(rows, PAGES_SCHEMA if name == "pages" else DOCUMENTS_SCHEMA),
        f"{folder}/{name}.parquet",
    )
    return str(folder)


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def tokenize_lowercase(text):
    return words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def sort_rows(rows):
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def about(rows, rel=1e-9):
    """Sort rows and wrap their floats in ``pytest.approx`` for approximate comparison."""
    return [
        tuple(
            pytest.approx(value, rel=rel) if isinstance(value, float) else value
            for value in row
        )
        for row in sort_rows(rows)
    ]
