-- Reference result of the headline totals query.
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
), levels AS (
    SELECT measure, 'nation' AS level, NULL::VARCHAR AS state, NULL::VARCHAR AS county, rpt_date, daily_new FROM changes
    UNION ALL SELECT measure, 'state', state, NULL, rpt_date, daily_new FROM changes
    UNION ALL SELECT measure, 'county', state, county, rpt_date, daily_new FROM changes WHERE county IS NOT NULL
), daily_all AS (
    SELECT measure, level, state, county, rpt_date, coalesce(sum(daily_new), 0)::BIGINT AS daily_new
    FROM levels GROUP BY ALL
), daily AS (
    SELECT * FROM daily_all x
    WHERE x.measure = 'confirmed' OR x.level = 'nation'
       OR EXISTS (SELECT 1 FROM daily_all y WHERE y.measure = 'confirmed' AND y.level = x.level
                  AND y.state = x.state AND y.county IS NOT DISTINCT FROM x.county)
)
SELECT measure, level, state, county, sum(daily_new)::BIGINT AS total, count(DISTINCT rpt_date) AS dates
FROM daily GROUP BY ALL
