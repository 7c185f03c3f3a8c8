-- Reference result of the county case forecast: a regression line through 14 daily changes, carried on for 14 days.
WITH long AS (
    SELECT UID AS uid, Province_State AS state, Admin2 AS county,
           try_strptime(substr(header, 3), '%Y_%m_%d')::DATE AS rpt_date, value
    FROM confirmed_wide UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$')))
), changes AS (
    SELECT *, value - lag(value) OVER (PARTITION BY uid ORDER BY rpt_date) AS change,
           row_number() OVER (PARTITION BY uid ORDER BY rpt_date DESC) AS back
    FROM long
), learned AS (
    SELECT uid, kind, regr_slope(change, epoch(rpt_date) / 86400) AS slope, avg(change) AS mean,
           avg(epoch(rpt_date) / 86400) FILTER (change IS NOT NULL) AS middle
    FROM changes JOIN (VALUES ('backtest', 14), ('future', 0)) AS k(kind, skipped) ON back BETWEEN skipped + 1 AND skipped + 14
    GROUP BY uid, kind
), days AS (
    SELECT uid, state, county, rpt_date, 'backtest' AS kind, change AS actual FROM changes WHERE back <= 14
    UNION ALL
    SELECT uid, state, county, (rpt_date + INTERVAL 1 DAY * n)::DATE, 'future', NULL FROM changes, range(1, 15) AS ahead(n) WHERE back = 1
)
SELECT uid, state, county, rpt_date, kind, actual::BIGINT AS actual,
       greatest(0, coalesce(mean + CASE WHEN isfinite(slope) THEN slope ELSE 0 END * (epoch(rpt_date) / 86400 - middle), mean, 0))::DOUBLE AS forecast
FROM days LEFT JOIN learned USING (uid, kind)
