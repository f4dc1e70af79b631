"""DuckDB SQL equivalents of the plans in :mod:`care_trends.plans.steps`."""

from care_trends.plans.common_sql import (
    DUE_LINES,
    EMERGENCY_SUM,
    MEASURE_LIST,
    PARSED_LINES,
    boards,
)
from care_trends.plans.defaults import ORG_CODE

DROP_TOTAL_ROWS = f"""
WITH {PARSED_LINES}
SELECT file_id, line_no, line_text FROM parsed WHERE kind IN ('valid', 'malformed')
"""

NORMALISE_PERIOD = f"""
WITH {PARSED_LINES}
SELECT f[1] AS period_raw, count(*) AS n_lines, period
FROM parsed WHERE f IS NOT NULL AND kind IN ('valid', 'malformed') GROUP BY ALL
"""

PROJECT_ORGANISATIONS = f"""
WITH {DUE_LINES} SELECT file_id, line_no, org_code, parent_org, org_name FROM due_lines
"""

PROJECT_MONTHLY_DATA = f"""
WITH {DUE_LINES} SELECT file_id, line_no, period, org_code, {MEASURE_LIST} FROM due_lines
"""

DEDUP_ORGANISATIONS = (
    f"WITH {DUE_LINES} SELECT org_code, parent_org, org_name FROM first_sightings"
)

DEDUP_MONTHLY_DATA = (
    f"WITH {DUE_LINES} SELECT period, org_code, {MEASURE_LIST} FROM first_lines"
)

NEW_ORGANISATIONS = f"{DEDUP_ORGANISATIONS} ANTI JOIN organisation USING (org_code)"

NEW_MONTHLY_DATA = (
    f"{DEDUP_MONTHLY_DATA} ANTI JOIN monthly_data USING (period, org_code)"
)

FILTER_BY_ORGANISATION = f"SELECT * FROM monthly_data WHERE org_code = '{ORG_CODE}'"

FILTER_POSITIVE_WAITS = "SELECT * FROM monthly_data WHERE twelve_plus > 0"

EMERGENCY_TOTAL = (
    f"SELECT period, org_code, {EMERGENCY_SUM} AS emergency_sum FROM monthly_data"
)

JOIN_ORGANISATION_NAMES = f"""
SELECT org_code, period, {MEASURE_LIST}, org_name
FROM monthly_data JOIN organisation USING (org_code)
"""

COUNT_PERIODS = """
SELECT 'top_emergency' AS board, count(DISTINCT period) AS n_periods FROM monthly_data
UNION ALL SELECT 'top_long_wait', count(DISTINCT period) FROM monthly_data WHERE twelve_plus > 0
"""

COUNT_ROWS_PER_ORGANISATION = """
SELECT 'top_emergency' AS board, org_code, count(*) AS n_rows FROM monthly_data GROUP BY org_code
UNION ALL
SELECT 'top_long_wait', org_code, count(*) FROM monthly_data WHERE twelve_plus > 0 GROUP BY org_code
"""

COMPLETE_REPORTERS = f"WITH {boards()} SELECT org_code FROM complete"

PERSISTENT_LONG_WAITS = f"WITH {boards()} SELECT org_code FROM persistent"

EMERGENCY_BY_PERIOD_ORG = f"""
WITH {boards()}
SELECT org_code, org_name, period, emergency_sum
FROM entries JOIN series USING (org_code) WHERE board = 'top_emergency'
"""

SORT_BY_ORG_PERIOD = f"""
WITH {boards()}
SELECT org_code, org_name, period, twelve_plus
FROM entries JOIN series USING (org_code) WHERE board = 'top_long_wait' ORDER BY org_code, period
"""

EMERGENCY_TOTAL_PER_ORG = f"""
WITH {boards()} SELECT org_code, score FROM entries WHERE board = 'top_emergency'
"""

PEAK_WAIT_PER_ORG = f"""
WITH {boards()} SELECT org_code, score FROM entries WHERE board = 'top_long_wait'
"""

TOP_BY_EMERGENCY_TOTAL = f"""
WITH {boards()}
SELECT rank, org_code, score FROM entries WHERE board = 'top_emergency' AND rank <= 5
"""

TOP_BY_PEAK_WAIT = f"""
WITH {boards()}
SELECT rank, org_code, score FROM entries WHERE board = 'top_long_wait' AND rank <= 5
"""
