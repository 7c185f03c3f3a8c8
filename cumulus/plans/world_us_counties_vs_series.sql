-- Reference result of the world us counties vs series query.
WITH long AS (
    SELECT 'confirmed' AS measure, UID AS uid, FIPS AS fips, Admin2 AS county, Province_State AS state,
           try_strptime(substr(header, 3), '%Y_%m_%d')::DATE AS rpt_date, value
    FROM confirmed_wide UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$')))
    UNION ALL
    SELECT 'deaths', UID, FIPS, Admin2, Province_State,
           try_strptime(substr(header, 3), '%Y_%m_%d')::DATE, value
    FROM deaths_wide UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$')))
), w AS (
    SELECT Province_State AS state, Admin2 AS county, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS report_date,
           (CASE WHEN count(Confirmed) = count(*) THEN sum(Confirmed) END)::BIGINT AS world_confirmed
    FROM world_daily_reports WHERE Country_Region = 'US' AND Admin2 IS NOT NULL GROUP BY ALL
), s AS (
    SELECT state, county, rpt_date, sum(value)::BIGINT AS series_confirmed FROM long WHERE measure = 'confirmed' GROUP BY ALL
)
SELECT w.state, w.county, w.report_date, w.world_confirmed, s.series_confirmed,
       (w.world_confirmed - s.series_confirmed)::BIGINT AS difference
FROM w LEFT JOIN s ON w.state = s.state AND w.county = s.county AND w.report_date = s.rpt_date
