-- Reference result of the state trend all dates query.
WITH long AS (
    SELECT 'confirmed' AS measure, UID AS uid, FIPS AS fips, Admin2 AS county, Province_State AS state,
           try_strptime(substr(header, 3), '%Y_%m_%d')::DATE AS rpt_date, value
    FROM confirmed_wide UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$')))
    UNION ALL
    SELECT 'deaths', UID, FIPS, Admin2, Province_State,
           try_strptime(substr(header, 3), '%Y_%m_%d')::DATE, value
    FROM deaths_wide UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$')))
), changes AS (
    SELECT *,
           CASE WHEN county IS NULL THEN 0
                WHEN row_number() OVER s = 1 THEN 0
                ELSE value - lag(value) OVER s END AS daily_new,
           lag(value) OVER s AS previous_value
    FROM long
    WINDOW s AS (PARTITION BY measure, state, county ORDER BY rpt_date)
), per_state AS (
    SELECT measure, state, rpt_date, coalesce(sum(daily_new), 0)::BIGINT AS daily_new FROM changes GROUP BY ALL
), after AS (
    SELECT *, row_number() OVER (PARTITION BY measure, state ORDER BY rpt_date) AS r,
           count(*) OVER (PARTITION BY measure, state) AS n FROM per_state
), centred AS (SELECT *, least(greatest(r, 11), n - 10) AS c FROM after),
smoothed AS (
    SELECT a.measure, a.state, a.rpt_date,
           sum(b.daily_new::DOUBLE * (48070 + 1311 * (a.r - a.c) * (b.r - a.c)
               + 5 * (3 * (a.r - a.c) * (a.r - a.c) - 110) * (3 * (b.r - a.c) * (b.r - a.c) - 110))) / 1009470.0 AS trend
    FROM centred a JOIN after b ON a.measure = b.measure AND a.state = b.state AND b.r BETWEEN a.c - 10 AND a.c + 10
    WHERE a.n >= 21 GROUP BY ALL
)
SELECT a.measure, a.state, a.rpt_date, a.daily_new, s.trend
FROM after a LEFT JOIN smoothed s ON a.measure = s.measure AND a.state = s.state AND a.rpt_date = s.rpt_date
