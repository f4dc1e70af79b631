"""DuckDB reference SQL for the queries in :mod:`care_trends.plans.analysis`."""

from care_trends.plans.common_sql import EMERGENCY_SUM, union_per_measure
from care_trends.schema import DEPARTMENTS, MEASURES

_SERIES_CTES = f"""
series AS (SELECT org_code, period, twelve_plus, {EMERGENCY_SUM} AS total FROM monthly_data),
dated AS (
    SELECT *, try_cast(period[:4] AS INT) * 12 + try_cast(period[6:] AS INT) - 1 AS t
    FROM series WHERE regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])')
),
periods AS (SELECT period, row_number() OVER (ORDER BY period) AS i FROM series GROUP BY period),
lives AS (SELECT org_code, min(period) AS born, max(period) AS gone FROM series GROUP BY ALL)
"""

STORE_INTEGRITY_AUDIT = f"""
SELECT DISTINCT 'unlisted_code' AS finding, org_code, NULL::VARCHAR AS period
FROM monthly_data ANTI JOIN organisation USING (org_code)
UNION ALL SELECT 'no_figures', org_code, NULL
    FROM organisation ANTI JOIN monthly_data USING (org_code)
UNION ALL SELECT 'shared_name', org_code, NULL FROM organisation
    QUALIFY count(org_name) OVER (PARTITION BY org_name) > 1
UNION ALL SELECT 'all_null', org_code, period FROM monthly_data
    WHERE {" AND ".join(f"{name} IS NULL" for name in MEASURES)}
UNION ALL SELECT 'negative', org_code, period FROM monthly_data
    WHERE {" OR ".join(f"{name} < 0" for name in MEASURES)}
UNION ALL SELECT 'over4_exceeds_attendances', org_code, period FROM monthly_data
    WHERE att_over4_type1 > att_type1 OR att_over4_type2 > att_type2 OR att_over4_other > att_other
"""

MEASURE_PROFILE = union_per_measure("""
SELECT period, '{m}' AS measure, count({m}) AS n_filled, count(*) FILTER ({m} IS NULL) AS n_null,
    count(*) FILTER ({m} = 0) AS n_zero, sum({m})::BIGINT AS total,
    min({m}) AS lowest, max({m}) AS highest
FROM monthly_data GROUP BY period
""")

REPORTING_GAPS = f"""
WITH {_SERIES_CTES},
expected AS (SELECT *, unnest((SELECT list(period) FROM periods)) AS period FROM lives),
missing AS (
    SELECT *, i - row_number() OVER (PARTITION BY org_code ORDER BY i) AS run
    FROM expected JOIN periods USING (period) ANTI JOIN series USING (org_code, period)
)
SELECT org_code, min(period) AS from_period, max(period) AS to_period, count(*)::INT AS n_missing,
    CASE WHEN to_period < born THEN 'before_first' WHEN from_period > gone THEN 'after_last'
         ELSE 'between' END AS gap_kind
FROM missing GROUP BY org_code, run, born, gone
"""

PERIOD_COVERAGE = f"""
WITH {_SERIES_CTES},
expected AS (SELECT *, unnest((SELECT list(period) FROM periods)) AS period FROM lives),
presence AS (
    SELECT *, total IS NOT NULL AS reports,
        bool_and(total IS NOT NULL) OVER (PARTITION BY org_code ORDER BY period) AS unbroken
    FROM expected LEFT JOIN series USING (org_code, period)
)
SELECT period, count(*) FILTER (reports) AS n_reporting,
    count(*) FILTER (period = born) AS n_first, count(*) FILTER (period = gone) AS n_last,
    count(*) FILTER (NOT reports AND period BETWEEN born AND gone) AS n_skipping,
    count(*) FILTER (unbroken) AS n_complete
FROM presence GROUP BY period
"""

SPLIT_BY_DEPARTMENT = " UNION ALL ".join(
    f"""SELECT period, org_code, '{d}' AS department, att_{d} AS attendances,
        att_booked_{d} AS booked, att_over4_{d} AS over4, att_over4_booked_{d} AS over4_booked,
        emergency_{d} AS emergency
    FROM monthly_data
    WHERE len([x FOR x IN [attendances, booked, over4, over4_booked, emergency] IF x <> 0]) > 0"""
    for d in DEPARTMENTS
)

PARENT_MONTHLY_TOTALS = f"""
SELECT ['parent_period', 'parent', 'period', 'all'][grouping(parent_org, period) + 1] AS grain,
    parent_org, period, count(DISTINCT org_code) AS n_organisations,
    sum({EMERGENCY_SUM})::BIGINT AS emergency_sum,
    sum(coalesce(twelve_plus, 0))::BIGINT AS twelve_plus_sum
FROM monthly_data JOIN organisation USING (org_code)
GROUP BY CUBE (parent_org, period) HAVING count(*) > 0
"""

FOUR_HOUR_PERFORMANCE = """
WITH units AS (
    SELECT org_code, parent_org, period[:4] AS report_year,
        unnest([att_type1, att_type2, att_other]) AS seen,
        unnest([att_over4_type1, att_over4_type2, att_over4_other]) AS slow
    FROM monthly_data JOIN organisation USING (org_code)
),
yearly AS (
    SELECT org_code, report_year, parent_org,
        coalesce(sum(seen) FILTER (slow IS NOT NULL), 0)::BIGINT AS attendances,
        coalesce(sum(slow) FILTER (seen IS NOT NULL), 0)::BIGINT AS over4
    FROM units GROUP BY ALL
)
SELECT *, if(attendances > 0, (attendances - over4) / attendances, NULL) AS within4_share,
    if(sum(attendances) OVER w > 0, sum(attendances - over4) OVER w / sum(attendances) OVER w, NULL)
        AS parent_share
FROM yearly WINDOW w AS (PARTITION BY parent_org, report_year)
"""

MONTHLY_WAIT_LEAGUE = f"""
WITH {_SERIES_CTES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY period ORDER BY twelve_plus DESC) AS rank
    FROM series JOIN periods USING (period) WHERE twelve_plus > 0
)
SELECT a.period, a.org_code, a.twelve_plus, a.rank, b.rank AS previous_rank,
    b.rank - a.rank AS places_risen
FROM ranked a LEFT JOIN ranked b ON a.org_code = b.org_code AND a.i = b.i + 1
"""

LONG_WAIT_CONCENTRATION = """
WITH ordered AS (
    SELECT period, twelve_plus AS x, row_number() OVER down AS place,
        sum(twelve_plus) OVER down - twelve_plus AS held,
        count(*) OVER (PARTITION BY period) AS n,
        sum(twelve_plus) OVER (PARTITION BY period) AS total
    FROM monthly_data WHERE twelve_plus >= 0
    WINDOW down AS (PARTITION BY period ORDER BY twelve_plus DESC, org_code)
)
SELECT period, n AS n_organisations, total::BIGINT AS twelve_plus_sum,
    count(*) FILTER (2 * held < total) AS n_for_half,
    count(*) FILTER (10 * held < 9 * total) AS n_for_ninety,
    sum(held - (place - 1) * x) / (n * total) AS gini
FROM ordered WHERE total > 0 GROUP BY period, n, total
"""

DENSE_TREND_SERIES = f"""
WITH {_SERIES_CTES},
months AS (SELECT org_code, unnest(range(min(t), max(t) + 1)) AS m FROM dated GROUP BY org_code)
SELECT months.org_code, printf('%04d-%02d', m // 12, m % 12 + 1) AS period, m = t AS is_reported,
    dated.period AS source_period, twelve_plus, total AS emergency_sum
FROM months ASOF JOIN dated ON months.org_code = dated.org_code AND m >= t
"""

YEAR_ON_YEAR_CHANGE = f"""
WITH {_SERIES_CTES}
SELECT a.org_code, a.period, a.total AS emergency_sum, a.total - b.total AS emergency_change,
    if(b.total > 0, (a.total - b.total) / b.total, NULL) AS emergency_growth,
    a.twelve_plus, a.twelve_plus - b.twelve_plus AS twelve_plus_change
FROM dated a JOIN dated b ON a.org_code = b.org_code AND a.t = b.t + 12
"""

ROLLING_ANNUAL_TOTALS = f"""
WITH {_SERIES_CTES}
SELECT a.org_code, a.period, count(*)::INT AS n_months, sum(b.total)::BIGINT AS emergency_sum,
    avg(b.total) AS emergency_mean, sum(b.twelve_plus)::BIGINT AS twelve_plus_sum,
    max(b.twelve_plus) AS peak_wait
FROM dated a JOIN dated b ON a.org_code = b.org_code AND b.t BETWEEN a.t - 11 AND a.t
GROUP BY a.org_code, a.period
"""

LONG_WAIT_STREAKS = """
WITH waits AS (
    SELECT *, max(period) OVER () AS latest, dense_rank() OVER (ORDER BY period)
        - row_number() OVER (PARTITION BY org_code ORDER BY period) AS run
    FROM monthly_data WHERE twelve_plus > 0
)
SELECT org_code, min(period) AS from_period, max(period) AS to_period, count(*)::INT AS n_periods,
    sum(twelve_plus)::BIGINT AS twelve_plus_sum, max(twelve_plus) AS peak_wait,
    max(period) = latest AS is_ongoing
FROM waits GROUP BY org_code, run, latest
"""

_SEASONAL_INDEX_COLUMNS = ", ".join(
    f"avg(total) FILTER (period LIKE '%-{month:02d}') / avg(total) AS index_{month:02d}"
    for month in range(1, 13)
)

SEASONAL_PROFILE = f"""
WITH {_SERIES_CTES}
SELECT org_code, avg(total) AS mean_emergency, {_SEASONAL_INDEX_COLUMNS}
FROM dated GROUP BY org_code HAVING sum(total) > 0
"""

WAIT_ADMISSION_CORRELATION = f"""
WITH {_SERIES_CTES},
fits AS (
    SELECT org_code, count(*) AS n_months, corr(total, twelve_plus) AS r,
        count(DISTINCT total) > 1 AND count(DISTINCT twelve_plus) > 1 AS varies
    FROM series WHERE twelve_plus IS NOT NULL GROUP BY org_code
)
SELECT org_code, n_months, if(varies, if(abs(r) <= 1e-9, 0, r), NULL) AS correlation FROM fits
"""

TREND_SLOPES = f"""
WITH {_SERIES_CTES},
points AS (
    SELECT org_code, t, 'emergency_sum' AS indicator, total AS y FROM dated
    UNION ALL SELECT org_code, t, 'twelve_plus', twelve_plus
    FROM dated WHERE twelve_plus IS NOT NULL
),
fits AS (
    SELECT org_code, indicator, count(*) AS n_points, regr_slope(y, t) AS b,
        if(count(DISTINCT y) > 1, regr_r2(y, t), NULL) AS r2
    FROM points GROUP BY ALL HAVING count(*) > 1
)
SELECT org_code, indicator, n_points, if(abs(b) <= 1e-9, 0, b) AS slope,
    if(r2 <= 1e-9, 0, r2) AS r_squared
FROM fits
"""

UNUSUAL_MONTHS = f"""
WITH {_SERIES_CTES},
levels AS (
    SELECT org_code, median(total::DOUBLE) AS median_emergency
    FROM series GROUP BY org_code HAVING count(*) >= 12
),
spreads AS (
    SELECT org_code, median_emergency, median(abs(total - median_emergency)) AS median_deviation
    FROM series JOIN levels USING (org_code) GROUP BY ALL
)
SELECT org_code, period, total AS emergency_sum, median_emergency, median_deviation,
    if(total > median_emergency, 'high', 'low') AS direction
FROM series JOIN spreads USING (org_code)
WHERE median_deviation > 0 AND abs(total - median_emergency) > 5 * median_deviation
"""

EMERGENCY_LEVEL_SHIFTS = f"""
WITH {_SERIES_CTES},
cuts AS (
    SELECT a.org_code, a.period AS shift_period,
        count(*) FILTER (b.period < a.period) AS n1,
        sum(b.total) FILTER (b.period < a.period) AS s1,
        count(*) FILTER (b.period >= a.period) AS n2,
        sum(b.total) FILTER (b.period >= a.period) AS s2,
        s1 * s1 * n2 + s2 * s2 * n1 AS explained
    FROM series a JOIN series b USING (org_code)
    GROUP BY a.org_code, a.period HAVING n1 >= 6 AND n2 >= 6
)
SELECT org_code, shift_period, s1 / n1 AS mean_before, s2 / n2 AS mean_after FROM cuts
QUALIFY row_number() OVER (
    PARTITION BY org_code
    ORDER BY explained // (n1 * n2) DESC, explained % (n1 * n2) / (n1 * n2) DESC, n1) = 1
"""

# Exact counts that ``approx_long_wait_reach`` estimates.
EXACT_LONG_WAIT_REACH = f"""
WITH {_SERIES_CTES},
waits AS (SELECT * FROM dated JOIN organisation USING (org_code) WHERE twelve_plus > 0),
cells AS (SELECT parent_org, period, t, count(*) AS n_this_month FROM waits GROUP BY ALL)
SELECT c.parent_org, c.period, n_this_month, count(DISTINCT org_code) AS n_organisations
FROM cells c JOIN waits w
    ON c.parent_org IS NOT DISTINCT FROM w.parent_org AND w.t BETWEEN c.t - 11 AND c.t
GROUP BY ALL
"""

LIKE_FOR_LIKE_TRENDS = f"""
WITH {_SERIES_CTES},
used AS (
    SELECT org_code, parent_org, i, unnest(['emergency_sum', 'twelve_plus']) AS indicator,
        unnest([total, twelve_plus]) AS v
    FROM series JOIN organisation USING (org_code) JOIN periods USING (period)
),
steps AS (
    SELECT c.indicator, c.parent_org, p.period,
        count(*) FILTER (a.v IS NOT NULL AND b.v IS NOT NULL) AS n_matched,
        coalesce(sum(a.v) FILTER (b.v IS NOT NULL), 0)::BIGINT AS matched_before,
        coalesce(sum(b.v) FILTER (a.v IS NOT NULL), 0)::BIGINT AS matched_now,
        coalesce(sum(b.v) FILTER (a.v IS NULL), 0)::BIGINT AS joined_sum,
        coalesce(sum(a.v) FILTER (b.v IS NULL), 0)::BIGINT AS left_sum
    FROM (SELECT DISTINCT org_code, parent_org, indicator FROM used) c JOIN periods p ON p.i > 1
    LEFT JOIN used a ON a.org_code = c.org_code AND a.indicator = c.indicator AND a.i = p.i - 1
    LEFT JOIN used b ON b.org_code = c.org_code AND b.indicator = c.indicator AND b.i = p.i
    GROUP BY ALL
)
SELECT *, 100 * product(if(matched_before > 0 AND matched_now > 0, matched_now / matched_before, 1))
    OVER (PARTITION BY indicator, parent_org ORDER BY period) AS chain_index
FROM steps
"""
