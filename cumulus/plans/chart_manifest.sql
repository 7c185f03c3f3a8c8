-- Reference result of the chart manifest query.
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
), totals AS (
    SELECT *, sum(daily_new) OVER (PARTITION BY measure, level, state, county)::BIGINT AS total
    FROM daily
), after AS (
    SELECT *, row_number() OVER (PARTITION BY measure, level, state, county ORDER BY rpt_date) AS r,
           count(*) OVER (PARTITION BY measure, level, state, county) AS n
    FROM totals WHERE rpt_date > DATE '2020-01-27'
), centred AS (
    SELECT *, least(greatest(r, 11), n - 10) AS c FROM after
), smoothed AS (
    SELECT a.measure, a.level, a.state, a.county, a.rpt_date,
           sum(b.daily_new::DOUBLE * (48070 + 1311 * (a.r - a.c) * (b.r - a.c)
               + 5 * (3 * (a.r - a.c) * (a.r - a.c) - 110) * (3 * (b.r - a.c) * (b.r - a.c) - 110)))
           / 1009470.0 AS trend
    FROM centred a JOIN after b
      ON a.measure = b.measure AND a.level = b.level
     AND a.state IS NOT DISTINCT FROM b.state AND a.county IS NOT DISTINCT FROM b.county
     AND b.r BETWEEN a.c - 10 AND a.c + 10
    WHERE a.n >= 21
    GROUP BY ALL
), trends AS (
    SELECT a.measure, a.level, a.state, a.county, a.rpt_date, a.daily_new, s.trend, a.total
    FROM after a LEFT JOIN smoothed s
      ON a.measure = s.measure AND a.level = s.level AND a.rpt_date = s.rpt_date
     AND a.state IS NOT DISTINCT FROM s.state AND a.county IS NOT DISTINCT FROM s.county
), charts AS (
    SELECT measure, level, state, county, max(total) AS total,
           CASE level WHEN 'nation' THEN 'US' WHEN 'state' THEN state ELSE county END AS name
    FROM trends GROUP BY ALL
)
SELECT measure, level, state, county,
       CASE WHEN level = 'county' THEN state || '/' ELSE '' END || name
         || CASE WHEN measure = 'confirmed' THEN 'Confirmed.png' ELSE 'Deaths.png' END AS path,
       name || CASE WHEN measure = 'confirmed' THEN ' - New Cases per Day' ELSE ' - Deaths per Day' END AS title,
       CASE WHEN total < 0 THEN '-' ELSE '' END || format('{:,}', abs(total))
         || CASE WHEN measure = 'confirmed' THEN ' cases' ELSE ' deaths' END AS total_text,
       'August 10, 2021 02:05PM' AS updated,
       ((DATE '2021-08-10' - DATE '2020-01-20') // 105)::INTEGER AS tick_weeks
FROM charts
