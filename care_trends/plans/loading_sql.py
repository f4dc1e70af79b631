"""DuckDB SQL equivalents of the plans in :mod:`care_trends.plans.loading`."""

from care_trends import schema
from care_trends.plans.common_sql import (
    DUE_LINES,
    EMERGENCY_SUM,
    MEASURE_LIST,
    PARSED_LINES,
    boards,
    due_releases_ctes,
    append_new_keys_sql,
)
from care_trends.plans.defaults import ORG_CODE, RUN_DATE

CREATE_STORE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column.name}' AS column_name,
        '{column.dataType.simpleString()}' AS data_type,
        count(*) AS n_rows, count({column.name}) AS n_filled FROM {table}"""
    for table, columns in {
        "organisation": schema.ORGANISATION,
        "monthly_data": schema.MONTHLY_DATA,
    }.items()
    for column in columns
)

BACKFILL_RELEASES = (
    f"WITH {DUE_LINES} SELECT period, org_code, {MEASURE_LIST} FROM first_lines"
)

LOAD_AND_REPORT = f"""
WITH {DUE_LINES}, {boards("first_lines", "first_sightings")},
chosen AS (
    SELECT board AS report, rank, org_code, org_name FROM entries WHERE rank <= 5
    UNION ALL
    SELECT unnest(['org_emergency', 'org_long_wait']), NULL, org_code, org_name
    FROM first_sightings WHERE org_code = '{ORG_CODE}'
)
SELECT chosen.*, period, if(report LIKE '%emergency', emergency_sum, twelve_plus) AS figure
FROM chosen JOIN series USING (org_code)
"""

REFRESH_MONTHLY_DATA = f"WITH {DUE_LINES} {append_new_keys_sql('first_lines')}"

REFRESH_ORGANISATIONS = f"""
WITH {DUE_LINES}
SELECT org_code, parent_org, org_name, false AS is_new FROM organisation
UNION ALL
SELECT org_code, parent_org, org_name, true
FROM first_sightings ANTI JOIN organisation USING (org_code)
"""

LOAD_UNTIL_BAD_RELEASE = f"""
WITH {DUE_LINES},
flaws AS (
    SELECT file_id, min(line_no) AS bad_line FROM parsed WHERE kind = 'malformed' GROUP BY ALL
),
outcomes AS (
    SELECT *, min(release_month) FILTER (bad_line IS NOT NULL) OVER () AS failed_month,
        CASE WHEN release_month = failed_month THEN 'failed'
             WHEN release_month > failed_month THEN 'not_reached' ELSE 'loaded' END AS outcome
    FROM due LEFT JOIN flaws USING (file_id)
)
SELECT release_month, file_id, outcome, if(outcome = 'failed', bad_line, NULL) AS first_bad_line,
    (SELECT count(*) FROM first_lines l WHERE l.file_id = o.file_id AND outcome = 'loaded')
        AS rows_added,
    (SELECT count(*) FROM first_sightings l WHERE l.file_id = o.file_id AND outcome = 'loaded')
        AS organisations_added
FROM outcomes o
"""

RESUME_INTERRUPTED_LOAD = f"""
WITH {DUE_LINES},
directory AS (SELECT org_code FROM organisation UNION SELECT org_code FROM due_lines)
SELECT period, count(*) AS n_rows,
    count(*) FILTER (org_code IN (SELECT org_code FROM directory)) AS n_listed,
    sum(coalesce(twelve_plus, 0))::BIGINT AS twelve_plus_sum,
    sum({EMERGENCY_SUM})::BIGINT AS emergency_sum
FROM ({append_new_keys_sql("first_lines")}) GROUP BY period
"""

_MONTHLY_RUNS = f"""
SELECT run::DATE AS run_date
FROM generate_series(DATE '2024-01-15', DATE '{RUN_DATE}', INTERVAL 1 MONTH) t(run)
"""

REBUILD_LOAD_HISTORY = f"""
WITH {PARSED_LINES}, {due_releases_ctes(_MONTHLY_RUNS)}
SELECT period, org_code, run_date, file_id, line_no, twelve_plus, {EMERGENCY_SUM} AS emergency_sum
FROM valid JOIN due USING (file_id) ANTI JOIN monthly_data USING (period, org_code)
QUALIFY row_number() OVER (
    PARTITION BY period, org_code ORDER BY run_date, release_month, line_no) = 1
"""

EXPORT_CODE_LIST = r"""
SELECT nullif(o.org_code, '') AS org_code, nullif(o.parent_org, '') AS parent_org,
    nullif(o.org_name, '') AS org_name,
    array_to_string([
        if(regexp_matches(x, '[,"\r\n]'), '"' || replace(x, '"', '""') || '"', coalesce(x, ''))
        FOR x IN [o.org_code, o.parent_org, o.org_name]
    ], ',') AS csv_line
FROM organisation o
"""

UPSERT_REVISED_FIGURES = f"""
WITH {DUE_LINES},
latest AS (SELECT period, org_code, {MEASURE_LIST} FROM last_lines),
changed AS (FROM latest EXCEPT SELECT period, org_code, {MEASURE_LIST} FROM monthly_data)
SELECT period, org_code, {MEASURE_LIST}, 'unchanged' AS outcome
FROM monthly_data ANTI JOIN changed USING (period, org_code)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN monthly_data USING (period, org_code)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN monthly_data USING (period, org_code)
"""

RELOAD_PERIOD_RANGE = f"""
WITH {DUE_LINES},
reloaded AS (SELECT * FROM first_lines WHERE period BETWEEN '2023-09' AND '2024-02'),
repaired AS (
    SELECT period, org_code, {EMERGENCY_SUM} AS total FROM reloaded
    UNION ALL
    SELECT period, org_code, {EMERGENCY_SUM} FROM monthly_data ANTI JOIN reloaded USING (period)
),
removed AS (SELECT period FROM monthly_data ANTI JOIN repaired USING (period, org_code))
SELECT period, (SELECT count(*) FROM monthly_data m WHERE m.period = r.period) AS rows_before,
    count(*) AS rows_after,
    (SELECT count(*) FROM removed m WHERE m.period = r.period) AS rows_removed,
    sum(total)::BIGINT AS emergency_sum
FROM repaired r GROUP BY period
"""

PUBLISH_CURRENT_CODE_LIST = f"""
WITH runs(run_no, run_date) AS (
    VALUES (1, DATE '2024-01-15'), (2, DATE '{RUN_DATE}'), (3, DATE '{RUN_DATE}')
),
{PARSED_LINES}, {due_releases_ctes("SELECT DISTINCT run_date FROM runs")},
directory AS (
    SELECT org_code, parent_org, org_name, 1 AS since FROM organisation
    UNION ALL
    SELECT org_code, parent_org, org_name, run_no
    FROM valid JOIN due USING (file_id) JOIN runs USING (run_date)
    ANTI JOIN organisation USING (org_code)
    QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY run_no, release_month, line_no) = 1
)
SELECT run_no, nullif(org_code, '') AS org_code, nullif(parent_org, '') AS parent_org,
    nullif(org_name, '') AS org_name, run_no IN (SELECT since FROM directory) AS was_written
FROM runs JOIN directory ON since <= run_no
"""
