-- Reference result of the county daily new query.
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
)
SELECT measure, uid, state, county, rpt_date, value, daily_new FROM changes
