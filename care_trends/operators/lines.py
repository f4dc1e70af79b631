"""Parse and validate the text lines of release files into typed rows.

A line's ``kind`` is the first match among ``header`` (line 1), ``blank``, ``total`` (first field
is ``TOTAL``), ``malformed`` and ``valid``. A malformed line's ``reason`` is the first check that it
fails: ``width`` (22 fields with valid quoting), ``period``, ``code`` or ``measure``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, transform, when

from care_trends.functions.csv_text import split_fields
from care_trends.functions.measures import measure_name, parse_figure
from care_trends.functions.periods import normalise_period
from care_trends.schema import LABEL_FIELDS, MEASURES, RELEASE_FIELDS

_IS_HEADER = "line_no = 1"
_IS_BLANK = "line_text IS NULL OR trim(line_text) = ''"
_IS_TOTAL = """substring_index(line_text, ',', 1) IN ('TOTAL', '"TOTAL"')"""
_HAS_EXPECTED_FIELD_COUNT = f"size(fields) <=> {len(RELEASE_FIELDS)}"
_MEASURE_TEXTS = f"slice(fields, {len(LABEL_FIELDS) + 1}, {len(MEASURES)})"


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop the header, blank and TOTAL lines."""
    return lines_df.filter(f"NOT ({_IS_HEADER} OR {_IS_BLANK} OR {_IS_TOTAL})")


def extract_raw_fields(lines_df: DataFrame) -> DataFrame:
    """Split data lines with 22 fields into unvalidated string columns. Empty fields become null."""
    fields_df = _with_columns_evaluated_once(
        filter_data_lines(lines_df), fields=split_fields(col("line_text"))
    )
    return fields_df.filter(_HAS_EXPECTED_FIELD_COUNT).selectExpr(
        "file_id",
        "line_no",
        *(f"{_field_sql(name)} AS {name}" for name in RELEASE_FIELDS),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``kind`` and the typed fields to numbered lines."""
    return mark_headers(parse_text(lines_df))


def parse_text(lines_df: DataFrame) -> DataFrame:
    """Derive ``kind``, ``reason``, ``bad_measure`` and the typed fields from the line text.

    Needs no line numbers, so it also works on streams. Apply :func:`mark_headers` afterwards.
    Measures are parsed for every line with the expected field count, including TOTAL lines.
    """
    fields_df = lines_df.withColumn("fields", split_fields(col("line_text")))
    typed_df = _with_columns_evaluated_once(
        fields_df.withColumn("figures", _parse_measures()),
        has_full_width=expr(_HAS_EXPECTED_FIELD_COUNT),
        period=normalise_period(expr("get(fields, 0)")),
        **{
            name: expr(_field_sql(name))
            for name in ("org_code", "parent_org", "org_name")
        },
        first_bad_measure=_first_bad_measure(),
    )
    validated_df = typed_df.selectExpr(
        "*",
        """CASE WHEN NOT has_full_width THEN 'width'
                WHEN period IS NULL THEN 'period'
                WHEN org_code IS NULL THEN 'code'
                WHEN first_bad_measure IS NOT NULL THEN 'measure' END AS reason""",
    )
    # Blank and TOTAL lines always fail a check, so a line that passes them all is valid.
    return validated_df.selectExpr(
        *lines_df.columns,
        f"""CASE WHEN reason IS NULL THEN 'valid'
                 WHEN {_IS_BLANK} THEN 'blank'
                 WHEN {_IS_TOTAL} THEN 'total'
                 ELSE 'malformed' END AS kind""",
        "reason",
        "if(reason = 'measure', first_bad_measure, NULL) AS bad_measure",
        "period",
        "org_code",
        "parent_org",
        "org_name",
        *(f"get(figures, {index}) AS {name}" for index, name in enumerate(MEASURES)),
    )


def mark_headers(parsed_df: DataFrame) -> DataFrame:
    """Mark the first line of each file as the header, regardless of its content."""
    return parsed_df.withColumn("kind", expr(f"if({_IS_HEADER}, 'header', kind)"))


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines without the raw text and validation columns."""
    return parsed_df.filter("kind = 'valid'").drop(
        "line_text", "kind", "reason", "bad_measure"
    )


def filter_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source, raw text and failure reason."""
    return parsed_df.filter("kind = 'malformed'").drop(
        "kind", "period", *RELEASE_FIELDS
    )


def keep_text_if_malformed(parsed_df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null except on malformed lines, to reduce storage and shuffle size."""
    return parsed_df.withColumn(
        "line_text", expr("if(kind = 'malformed', line_text, NULL)")
    )


def _field_sql(name: str) -> str:
    return f"nullif(get(fields, {RELEASE_FIELDS.index(name)}), '')"


def _parse_measures() -> Column:
    # Fast path: nearly all lines have digit-only measures, so one regex replaces one per measure.
    digits_only_sql = (
        f"substring_index(line_text, ',', -{len(MEASURES)}) RLIKE '^[0-9,]*+\\\\z'"
    )
    raw_measures = expr(_MEASURE_TEXTS)
    return when(
        expr(_HAS_EXPECTED_FIELD_COUNT),
        when(expr(digits_only_sql), raw_measures.try_cast("array<bigint>")).otherwise(
            transform(raw_measures, parse_figure)
        ),
    )


def _first_bad_measure() -> Column:
    measure_offset = len(LABEL_FIELDS)
    invalid_flags_sql = f"transform(figures, (n, i) -> n IS NULL AND trim(fields[i + {measure_offset}]) <> '')"
    return measure_name(expr(f"array_position({invalid_flags_sql}, true) - 1"))


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that they are evaluated once.

    Predicate pushdown copies an ordinary column's expression into the filter, which would split
    every line several times. Filters on a generator's output are not pushed down.
    """
    columns_struct = struct(*(value.alias(name) for name, value in columns.items()))
    return df.withColumn("values", columns_struct).selectExpr(
        *df.columns, "inline(array(`values`))"
    )
