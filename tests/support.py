"""Helpers for building test data and comparing Spark results with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from care_trends import schema
from care_trends.functions.periods import MONTH_NAMES

TABLE_SCHEMAS = {
    "organisation": schema.ORGANISATION,
    "monthly_data": schema.MONTHLY_DATA,
    "release_files": schema.RELEASE_FILES,
    "release_lines": schema.RELEASE_LINES,
    "trend_requests": schema.TREND_REQUESTS,
}

HEADER = ",".join(schema.RELEASE_FIELDS)

# Simulate cluster-scale tables: disable automatic broadcast joins and shuffle partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 13,
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_arrow_table(rows, spark_schema):
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def frame(spark, table, rows):
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS[table]), TABLE_SCHEMAS[table]
    )


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table]), path)


def write_tables(data_dir, **rows_by_table):
    """Write each table as three Parquet files so that queries run across multiple tasks."""
    for table in TABLE_SCHEMAS:
        for part in range(3):
            path = f"{data_dir}/{table}.parquet/part-{part}.parquet"
            write_rows(path, table, rows_by_table.get(table, [])[part::3])
    return str(data_dir)


def month(offset, first="2021-01"):
    """Return the period ``offset`` months after ``first``."""
    year, month_index = divmod(int(first[:4]) * 12 + int(first[5:]) - 1 + offset, 12)
    return f"{year:04d}-{month_index + 1:02d}"


def report(period, org_code, **measures):
    return {"period": period, "org_code": org_code, **measures}


def series(org_code, measure, values, first="2021-01"):
    """Build one row per month starting at ``first``. A value of ``...`` skips that month."""
    return [
        report(month(offset, first), org_code, **{measure: value})
        for offset, value in enumerate(values)
        if value is not ...
    ]


def label(period):
    return f"EDRet-{MONTH_NAMES[int(period[5:]) - 1].upper()}-{period[:4]}"


def path_of(period):
    file_name = f"Monthly-AE-{MONTH_NAMES[int(period[5:]) - 1]}-{period[:4]}.csv"
    return f"{month(1, period).replace('-', '/')}/{file_name}"


def make_release_line(
    period, org_code, org_name="NAME", parent_org="REGION ", **fields
):
    """Build a release CSV line. Unspecified measures default to 0."""
    dimensions = dict(
        period_raw=label(period), org_code=org_code, parent_org=parent_org
    )
    values = {**dimensions, "org_name": org_name, **fields}
    return ",".join(str(values.get(name, 0)) for name in schema.RELEASE_FIELDS)


def write_csv(path, lines, line_ending="\n"):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(line + line_ending for line in lines).encode())


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def run_sql(sql, data_dir):
    """Run a DuckDB query over ``data_dir`` and return its (name, type) pairs and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), sorted(
            result.fetchall(), key=_sort_key
        )


def assert_matches_sql(df, sql, data_dir):
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    actual_rows = collect_sorted_rows(df)
    for actual, expected in zip(actual_rows, expected_rows):
        assert all(map(_values_match, actual, expected)), f"{actual} != {expected}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
