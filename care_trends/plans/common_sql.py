"""SQL fragments shared by the DuckDB reference queries.

The reference queries favour readability over performance and share no logic with the Spark code.
"""

from care_trends.plans.defaults import RUN_DATE
from care_trends.schema import MEASURES

MEASURE_LIST = ", ".join(MEASURES)

EMERGENCY_SUM = "(coalesce(emergency_type1, 0) + coalesce(emergency_type2, 0) + coalesce(emergency_other, 0))"

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_PARSED_MEASURE_COLUMNS = ",\n".join(
    rf"""CASE WHEN regexp_full_match(f[{i}], ' *[+-]?[0-9]+(\.0)? *')
         THEN try_cast(replace(trim(f[{i}], ' '), '.0', '') AS BIGINT) END AS {name}"""
    for i, name in enumerate(MEASURES, start=5)
)
_BAD_MEASURE_CASES = "\n".join(
    f"WHEN {name} IS NULL AND trim(f[{i}], ' ') <> '' THEN '{name}'"
    for i, name in enumerate(MEASURES, start=5)
)

# CTEs for ``parsed`` (all lines of HTTP 200 file versions, classified by kind) and ``valid``.
PARSED_LINES = f"""
month_names AS (
    SELECT lower(monthname(make_date(2000, m, 1))) AS month_name, printf('%02d', m) AS mm
    FROM range(1, 13) t(m)
),
fields AS MATERIALIZED (
    SELECT file_id, file_path, line_no, line_text,
        CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{21}}') THEN [
            nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] END AS f
    FROM release_lines JOIN release_files USING (file_id)
    WHERE http_status = 200
),
typed AS MATERIALIZED (
    SELECT fields.*, f[2] AS org_code, f[3] AS parent_org, f[4] AS org_name,
        CASE WHEN regexp_full_match(split_part(f[1], '-', 3), '[0-9]{{4}}')
             THEN split_part(f[1], '-', 3) || '-' || mm END AS period,
        {_PARSED_MEASURE_COLUMNS}
    FROM fields LEFT JOIN month_names ON lower(split_part(f[1], '-', 2)) = month_name
),
checked AS (
    SELECT *, CASE {_BAD_MEASURE_CASES} END AS first_bad,
        CASE WHEN f IS NULL THEN 'width' WHEN period IS NULL THEN 'period'
             WHEN org_code IS NULL THEN 'code' WHEN first_bad IS NOT NULL THEN 'measure'
        END AS reason
    FROM typed
),
parsed AS MATERIALIZED (
    SELECT *,
        CASE WHEN line_no = 1 THEN 'header'
             WHEN regexp_full_match(coalesce(line_text, ''), ' *') THEN 'blank'
             WHEN split_part(line_text, ',', 1) IN ('TOTAL', '"TOTAL"') THEN 'total'
             WHEN reason IS NOT NULL THEN 'malformed' ELSE 'valid' END AS kind
    FROM checked
),
valid AS (SELECT * FROM parsed WHERE kind = 'valid')
"""


def due_releases_ctes(run_dates_sql: str) -> str:
    """Build the ``availability`` and ``due`` CTEs for each ``run_date`` in ``run_dates_sql``."""
    return f"""
    calendar AS (
        SELECT run_date, strftime(m, '%Y-%m') AS release_month,
            strftime(m + INTERVAL 1 MONTH, '%Y/%m/') || strftime(m, 'Monthly-AE-%B-%Y.csv') AS path
        FROM (
            SELECT run_date, unnest(range(
                TIMESTAMP '2020-08-01', date_trunc('month', run_date)::TIMESTAMP, INTERVAL 1 MONTH
            )) AS m FROM ({run_dates_sql})
        )
    ),
    newest AS (
        SELECT run_date, release_month, path, count(file_id) AS n_versions, max(file_id) AS file_id
        FROM calendar LEFT JOIN release_files ON path = file_path AND landed_at < run_date
        GROUP BY ALL
    ),
    availability AS (
        SELECT newest.*, http_status FROM newest LEFT JOIN release_files USING (file_id)
    ),
    due AS (SELECT run_date, release_month, file_id FROM availability WHERE http_status = 200)
    """


DUE_RELEASES = due_releases_ctes(f"SELECT DATE '{RUN_DATE}' AS run_date")

# Adds CTEs for the valid lines of due releases, and for those lines deduplicated to the first or
# last per (period, org_code) and the first per org_code.
DUE_LINES = f"""
{PARSED_LINES}, {DUE_RELEASES},
due_lines AS (SELECT * FROM valid JOIN due USING (file_id)),
first_lines AS (
    SELECT * FROM due_lines
    QUALIFY row_number() OVER (PARTITION BY period, org_code ORDER BY release_month, line_no) = 1
),
last_lines AS (
    SELECT * FROM due_lines
    QUALIFY row_number() OVER (
        PARTITION BY period, org_code ORDER BY release_month DESC, line_no DESC) = 1
),
first_sightings AS (
    SELECT * FROM due_lines
    QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY release_month, line_no) = 1
)
"""


def append_new_keys_sql(source_table: str) -> str:
    """Build SQL for the monthly table plus new-key rows of ``source_table``, flagged ``is_new``."""
    return f"""
    SELECT period, org_code, {MEASURE_LIST}, false AS is_new FROM monthly_data
    UNION ALL
    SELECT period, org_code, {MEASURE_LIST}, true
    FROM {source_table} ANTI JOIN monthly_data USING (period, org_code)
    """


def boards(monthly: str = "monthly_data", organisation: str = "organisation") -> str:
    """Build leaderboard CTEs: ``series``, cohorts ``complete`` and ``persistent``, ``entries``."""
    return f"""
    series AS (
        SELECT period, org_code, twelve_plus, {EMERGENCY_SUM} AS emergency_sum FROM {monthly}
    ),
    complete AS (
        SELECT org_code, sum(emergency_sum)::BIGINT AS score FROM series GROUP BY org_code
        HAVING count(*) = (SELECT count(DISTINCT period) FROM series)
    ),
    persistent AS (
        SELECT org_code, max(twelve_plus) AS score FROM series GROUP BY org_code
        HAVING score > 0 AND count(*) FILTER (twelve_plus > 0)
            = (SELECT count(DISTINCT period) FILTER (twelve_plus > 0) FROM series)
    ),
    entries AS (
        SELECT board, org_code, parent_org, org_name, score,
            row_number() OVER (PARTITION BY board ORDER BY score DESC, org_code)::INT AS rank
        FROM (
            SELECT 'top_emergency' AS board, * FROM complete
            UNION ALL SELECT 'top_long_wait', * FROM persistent
        ) JOIN {organisation} USING (org_code)
    )
    """


def union_per_measure(template: str) -> str:
    """Render ``template`` with each measure as ``{m}`` and combine the queries with UNION ALL."""
    return " UNION ALL ".join(f"({template.format(m=name)})" for name in MEASURES)
