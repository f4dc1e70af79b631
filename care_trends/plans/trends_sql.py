"""DuckDB SQL equivalents of the queries in :mod:`care_trends.plans.trends`."""

from string import ascii_lowercase, ascii_uppercase

from care_trends.plans.common_sql import EMERGENCY_SUM, boards, union_per_measure
from care_trends.plans.defaults import ORG_CODE

TOP_EMERGENCY_TREND = f"""
WITH {boards()}
SELECT rank, org_code, org_name, period, emergency_sum
FROM entries JOIN series USING (org_code) WHERE board = 'top_emergency' AND rank <= 5
"""

TOP_LONG_WAIT_TREND = f"""
WITH {boards()}
SELECT rank, org_code, org_name, period, twelve_plus
FROM entries JOIN series USING (org_code) WHERE board = 'top_long_wait' AND rank <= 5
"""

TOP_EMERGENCY_TREND_BY_NAME = f"""
WITH {boards()},
shown AS (
    SELECT rank, org_code AS ranked_code, org_name,
        min(org_code) OVER (PARTITION BY org_name) AS shown_code
    FROM entries WHERE board = 'top_emergency'
)
SELECT rank, ranked_code, org_code, org_name, period, emergency_sum
FROM shown JOIN series ON org_code = shown_code WHERE rank <= 5
"""

TOP_TRENDS_PER_PARENT = f"""
WITH {boards()},
regional AS (
    SELECT *, row_number() OVER (PARTITION BY board, parent_org ORDER BY rank)::INT AS place
    FROM entries
)
SELECT board AS report, parent_org, place AS rank, org_code, org_name, period,
    if(board = 'top_emergency', emergency_sum, twelve_plus) AS figure
FROM regional JOIN series USING (org_code) WHERE place <= 5
"""

TOP_ORGANISATIONS_PER_MEASURE = f"""
WITH {boards()},
figures AS ({union_per_measure("SELECT org_code, '{m}' AS measure, {m} AS figure FROM monthly_data")}),
scores AS (
    SELECT measure, 'total' AS basis, org_code, sum(figure)::BIGINT AS score
    FROM figures GROUP BY ALL
    UNION ALL SELECT measure, 'peak', org_code, max(figure) FROM figures GROUP BY ALL
)
SELECT measure, basis,
    row_number() OVER (PARTITION BY measure, basis ORDER BY score DESC, org_code)::INT AS rank,
    org_code, org_name, score
FROM scores JOIN organisation USING (org_code)
WHERE score IS NOT NULL AND org_code IN (SELECT org_code FROM complete)
QUALIFY rank <= 5
"""

ORG_LONG_WAIT_TREND = f"""
SELECT row_number() OVER (ORDER BY period)::INT AS position, period, twelve_plus
FROM monthly_data WHERE org_code = '{ORG_CODE}'
"""

ORG_EMERGENCY_TREND = f"""
SELECT row_number() OVER (ORDER BY period)::INT AS position, period,
    {EMERGENCY_SUM} AS emergency_sum
FROM monthly_data WHERE org_code = '{ORG_CODE}'
"""

COHORT_MEMBERSHIP = f"""
WITH {boards()}
SELECT org_code, count(*) AS n_periods, count(*) FILTER (twelve_plus > 0) AS n_wait_periods,
    org_code IN (SELECT org_code FROM complete) AS is_complete,
    org_code IN (SELECT org_code FROM persistent) AS is_persistent,
    org_code IN (SELECT org_code FROM organisation) AS is_listed,
    sum(emergency_sum)::BIGINT AS emergency_sum, max(twelve_plus) AS peak_wait
FROM series GROUP BY org_code
"""

COMPLETE_REPORTER_NAMES = f"""
WITH {boards()}
SELECT org_name, count(*) AS n_codes, min(org_code) AS first_code
FROM entries WHERE board = 'top_emergency' GROUP BY org_name
"""

EMERGENCY_SERIES_MAPS = f"""
WITH {boards()}
SELECT org_code, org_name, period, emergency_sum, score AS all_time_sum
FROM entries JOIN series USING (org_code) WHERE board = 'top_emergency'
"""

LONG_WAIT_SERIES_ARRAYS = f"""
WITH {boards()}
SELECT org_code, org_name,
    row_number() OVER (PARTITION BY org_code ORDER BY period)::INT AS position,
    period, twelve_plus, score AS peak_wait
FROM entries JOIN series USING (org_code) WHERE board = 'top_long_wait'
"""

VALIDATE_ORG_CODES = """
SELECT DISTINCT request_id, org_code,
    coalesce(org_code <> '' AND org_code IN (SELECT org_code FROM organisation), false) AS is_valid
FROM trend_requests WHERE menu_option IN ('3', '4')
"""

ANSWER_TREND_REQUESTS = f"""
SELECT DISTINCT request_id, org_code, period,
    if(menu_option = '3', 'twelve_plus', 'emergency_sum') AS measure,
    if(menu_option = '3', twelve_plus, {EMERGENCY_SUM}) AS figure
FROM trend_requests JOIN organisation USING (org_code) JOIN monthly_data USING (org_code)
WHERE menu_option IN ('3', '4')
"""

_TRANSLATE_ARGS = f"'{ascii_lowercase} ' || chr(160), '{ascii_uppercase}'"

SUGGEST_ORG_CODES = f"""
WITH refused AS (
    SELECT DISTINCT request_id, org_code, nullif(translate(org_code, {_TRANSLATE_ARGS}), '') AS t
    FROM trend_requests ANTI JOIN organisation USING (org_code) WHERE menu_option IN ('3', '4')
),
known AS (
    SELECT org_code AS stored, translate(org_code, {_TRANSLATE_ARGS}) AS c,
        translate(org_name, {_TRANSLATE_ARGS}) AS n
    FROM organisation
),
compared AS (
    SELECT t, stored,
        CASE WHEN t = c THEN 'code' WHEN t = n THEN 'name'
             WHEN abs(length(t) - length(c)) > 1 THEN NULL
             WHEN list_bool_or([
                 t[:i] = c[:i] AND (t[i + 2:] IN (c[i + 1:], c[i + 2:]) OR t[i + 1:] = c[i + 2:])
                 FOR i IN range(length(c) + 1)
             ]) THEN 'near_code' END AS kind
    FROM (SELECT DISTINCT t FROM refused), known
),
best AS (
    SELECT t, kind, count(*) AS n_candidates, min(stored) AS suggested_code
    FROM compared WHERE kind IS NOT NULL GROUP BY t, kind
    QUALIFY kind = min(kind) OVER (PARTITION BY t)
)
SELECT request_id, org_code, coalesce(kind, 'none') AS match_kind,
    coalesce(n_candidates, 0) AS n_candidates, suggested_code
FROM refused LEFT JOIN best USING (t)
"""
