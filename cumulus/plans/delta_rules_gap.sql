-- Reference result of the delta rules gap query.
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
), a AS (
    SELECT measure, level, state, sum(daily_new)::BIGINT AS diff_then_sum FROM daily WHERE level <> 'county' GROUP BY ALL
), b AS (
    SELECT 'confirmed' AS measure, level, state, coalesce(sum(new_cases), 0)::BIGINT AS sum_then_diff FROM summary WHERE level <> 'county' GROUP BY ALL
    UNION ALL
    SELECT 'deaths', level, state, coalesce(sum(new_deaths), 0)::BIGINT FROM summary WHERE level <> 'county' GROUP BY ALL
)
SELECT a.measure, a.level, a.state, a.diff_then_sum, b.sum_then_diff, (b.sum_then_diff - a.diff_then_sum)::BIGINT AS gap
FROM a JOIN b ON a.measure = b.measure AND a.level = b.level AND a.state IS NOT DISTINCT FROM b.state
