-- Reference result of the cumulative summary query.
WITH long AS (
    SELECT 'confirmed' AS measure, UID AS uid, FIPS AS fips, Admin2 AS county, Province_State AS state,
           try_strptime(substr(header, 3), '%Y_%m_%d')::DATE AS rpt_date, value
    FROM confirmed_wide UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$')))
    UNION ALL
    SELECT 'deaths', UID, FIPS, Admin2, Province_State,
           try_strptime(substr(header, 3), '%Y_%m_%d')::DATE, value
    FROM deaths_wide UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$')))
), tagged AS (
    SELECT state, county, rpt_date AS obs_date,
           CASE WHEN measure = 'confirmed' THEN value END AS c,
           CASE WHEN measure = 'deaths' THEN value END AS d,
           measure = 'confirmed' AS in_c, measure = 'deaths' AS in_d
    FROM long
), lv AS (
    SELECT 'nation' AS level, NULL::VARCHAR AS state, NULL::VARCHAR AS county, obs_date, c, d, in_c, in_d FROM tagged
    UNION ALL SELECT 'state', state, NULL, obs_date, c, d, in_c, in_d FROM tagged
    UNION ALL SELECT 'county', state, county, obs_date, c, d, in_c, in_d FROM tagged WHERE county IS NOT NULL
), sums AS (
    SELECT level, state, county, obs_date, coalesce(sum(c), 0)::BIGINT AS cum_confirmed,
           CASE WHEN bool_or(in_d) THEN coalesce(sum(d), 0) END::BIGINT AS cum_deaths
    FROM lv GROUP BY ALL HAVING bool_or(in_c)
), summary AS (
    SELECT level, state, county, obs_date, cum_confirmed,
           (cum_confirmed - coalesce(lag(cum_confirmed) OVER w, 0))::BIGINT AS new_cases,
           cum_deaths,
           (cum_deaths - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(cum_deaths) OVER w END)::BIGINT AS new_deaths
    FROM sums
    WINDOW w AS (PARTITION BY level, state, county ORDER BY obs_date)
)
SELECT * FROM summary
