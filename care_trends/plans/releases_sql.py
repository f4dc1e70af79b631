"""DuckDB SQL equivalents of the plans in :mod:`care_trends.plans.releases`."""

from care_trends.plans.common_sql import (
    DUE_LINES,
    DUE_RELEASES,
    EMERGENCY_SUM,
    PARSED_LINES,
    union_per_measure,
    append_new_keys_sql,
)
from care_trends.plans.defaults import RUN_DATE
from care_trends.schema import MEASURES, RELEASE_FIELDS

RELEASE_AVAILABILITY = f"""
WITH {DUE_RELEASES}
SELECT release_month, path AS file_path, n_versions, file_id, http_status,
    coalesce(http_status = 200, false) AS is_available
FROM availability
"""

_TEXT_FIELDS = ", ".join(
    f"f[{i}] AS {name}" for i, name in enumerate(RELEASE_FIELDS, start=1)
)

STAGE_RAW_RELEASES = f"""
WITH {PARSED_LINES}
SELECT file_id, line_no, {_TEXT_FIELDS}
FROM parsed WHERE f IS NOT NULL AND kind NOT IN ('header', 'total')
"""

VALIDATE_RELEASES = f"""
WITH {PARSED_LINES}
SELECT file_id, file_path, count(line_no) AS n_lines,
    count(*) FILTER (kind = 'blank') AS n_blank,
    count(*) FILTER (kind = 'total') AS n_total,
    count(*) FILTER (kind = 'malformed') AS n_malformed,
    count(*) FILTER (kind = 'valid') AS n_valid,
    n_valid - count(DISTINCT (period, org_code)) FILTER (kind = 'valid') AS n_repeated,
    count(DISTINCT period) FILTER (kind = 'valid') AS n_periods,
    CASE WHEN n_malformed > 0 THEN 'reject' WHEN n_valid = 0 THEN 'empty' ELSE 'accept'
    END AS verdict
FROM release_files LEFT JOIN parsed USING (file_id, file_path)
WHERE http_status = 200 GROUP BY file_id, file_path
"""

QUARANTINE_MALFORMED_LINES = f"""
WITH {PARSED_LINES}
SELECT file_id, file_path, line_no, line_text, reason,
    if(reason = 'measure', first_bad, NULL) AS bad_measure
FROM parsed WHERE kind = 'malformed'
"""

_SUMS_OF_MEASURE = """
SELECT file_id, '{m}' AS measure, coalesce(sum({m}) FILTER (kind = 'valid'), 0)::BIGINT AS line_sum,
    (sum({m}) FILTER (kind = 'total'))::BIGINT AS stated_sum
FROM parsed WHERE kind IN ('valid', 'total') GROUP BY file_id
"""

RECONCILE_TOTAL_LINES = f"""
WITH {PARSED_LINES}
SELECT *, stated_sum - line_sum AS difference,
    CASE WHEN difference = 0 THEN 'match' WHEN difference <> 0 THEN 'mismatch' ELSE 'no_total'
    END AS outcome
FROM ({union_per_measure(_SUMS_OF_MEASURE)})
"""

_REVISIONS_OF_MEASURE = """
SELECT period, org_code, '{m}' AS measure, kept.{m} AS kept_value, last_lines.{m} AS latest_value,
    file_id, line_no
FROM kept JOIN last_lines USING (period, org_code) WHERE kept_value IS DISTINCT FROM latest_value
"""

IGNORED_REVISIONS = f"""
WITH {DUE_LINES}, kept AS MATERIALIZED ({append_new_keys_sql("first_lines")})
{union_per_measure(_REVISIONS_OF_MEASURE)}
"""

_N_DIFFERENT = " + ".join(
    f"(a.{name} IS DISTINCT FROM b.{name})::INT" for name in MEASURES
)

REPUBLISHED_RELEASE_DIFF = f"""
WITH {PARSED_LINES},
pairs AS (
    SELECT b.file_id AS later_id, max(a.file_id) AS earlier_id
    FROM release_files a JOIN release_files b ON a.file_path = b.file_path AND a.file_id < b.file_id
    WHERE a.http_status = 200 AND b.http_status = 200 GROUP BY ALL
),
content AS (
    SELECT * FROM valid
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, period, org_code)
)
SELECT later_id AS file_id, earlier_id AS previous_file_id, period, org_code,
    CASE WHEN a.line_no IS NULL THEN 'added' WHEN b.line_no IS NULL THEN 'removed' ELSE 'changed'
    END AS change_kind,
    if(change_kind = 'changed', {_N_DIFFERENT}, NULL) AS n_changed
FROM (FROM pairs JOIN content ON file_id = earlier_id) a
FULL JOIN (FROM pairs JOIN content ON file_id = later_id) b
    USING (later_id, earlier_id, period, org_code)
WHERE n_changed IS DISTINCT FROM 0
"""

ORGANISATION_HISTORY = f"""
WITH {DUE_LINES},
labels AS (
    SELECT * FROM due_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY org_code, file_id)
),
changes AS (
    SELECT * FROM labels WINDOW w AS (PARTITION BY org_code ORDER BY release_month)
    QUALIFY row_number() OVER w = 1 OR parent_org IS DISTINCT FROM lag(parent_org) OVER w
        OR org_name IS DISTINCT FROM lag(org_name) OVER w
)
SELECT org_code, (row_number() OVER w)::INT AS version_no, parent_org, org_name,
    release_month AS from_month, lead(release_month) OVER w AS until_month
FROM changes WINDOW w AS (PARTITION BY org_code ORDER BY release_month)
"""

LATE_ARRIVALS = f"""
WITH {DUE_LINES},
delays AS (
    SELECT period, {EMERGENCY_SUM} AS total,
        (release_month[:4]::INT - period[:4]::INT) * 12 + release_month[6:]::INT - period[6:]::INT
            AS delay_months,
        cume_dist() OVER (PARTITION BY period ORDER BY release_month) AS arrived
    FROM first_lines
)
SELECT period, delay_months, count(*) AS n_rows, sum(total)::BIGINT AS emergency_sum,
    max(arrived) AS share_arrived
FROM delays GROUP BY period, delay_months
"""

ORGANISATION_LINEAGE = f"""
WITH RECURSIVE {PARSED_LINES},
labels AS (
    SELECT org_code, parent_org, org_name FROM organisation
    UNION SELECT org_code, parent_org, org_name FROM valid
),
links AS MATERIALIZED (
    SELECT DISTINCT a.org_code AS one, b.org_code AS other
    FROM labels a JOIN labels b USING (parent_org, org_name)
),
reach AS (
    SELECT DISTINCT org_code, org_code AS reached FROM labels
    UNION SELECT org_code, other FROM reach JOIN links ON reached = one
)
SELECT org_code, min(reached) AS lineage_code, count(*) AS n_codes FROM reach GROUP BY org_code
"""

SKIPPED_RELEASE_FILES = f"""
WITH {DUE_LINES},
held AS (
    SELECT period, org_code, true AS is_held FROM monthly_data
    UNION SELECT period, org_code, true FROM due_lines
),
file_keys AS (
    SELECT file_id, period, org_code, is_held, arg_min({EMERGENCY_SUM}, line_no) AS total
    FROM valid LEFT JOIN held USING (period, org_code) GROUP BY ALL
),
skipped AS (
    SELECT file_id, file_path,
        CASE WHEN landed_at >= DATE '{RUN_DATE}' THEN 'not_landed'
             WHEN file_path NOT IN (SELECT path FROM calendar) THEN 'off_calendar'
             WHEN file_id < max(file_id) FILTER (landed_at < DATE '{RUN_DATE}')
                 OVER (PARTITION BY file_path) THEN 'superseded'
             ELSE 'unusable' END AS reason
    FROM release_files
)
SELECT file_id, file_path, reason, count(period) AS n_keys,
    count(period) FILTER (is_held IS NULL) AS n_missed,
    coalesce(sum(total) FILTER (is_held IS NULL), 0)::BIGINT AS emergency_missed
FROM skipped ANTI JOIN due USING (file_id) LEFT JOIN file_keys USING (file_id) GROUP BY ALL
"""
