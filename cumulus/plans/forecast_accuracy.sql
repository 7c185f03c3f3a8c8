-- Reference result of the forecast accuracy: summed absolute errors of a regression line and of last week's mean.
WITH long AS (
    SELECT UID AS uid, Province_State AS state, try_strptime(substr(header, 3), '%Y_%m_%d')::DATE AS rpt_date, value
    FROM confirmed_wide UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$')))
), changes AS (
    SELECT *, value - lag(value) OVER (PARTITION BY uid ORDER BY rpt_date) AS change,
           row_number() OVER (PARTITION BY uid ORDER BY rpt_date DESC) AS back
    FROM long
), learned AS (
    SELECT uid, regr_slope(change, -back) AS slope, avg(change) AS mean, avg(-back) FILTER (change IS NOT NULL) AS middle,
           greatest(0, coalesce(avg(change) FILTER (back <= 21), 0)) AS plain
    FROM changes WHERE back BETWEEN 15 AND 28 GROUP BY uid
), errors AS (
    SELECT state, change, abs(change - plain) AS plain_error,
           abs(change - greatest(0, coalesce(mean + CASE WHEN isfinite(slope) THEN slope ELSE 0 END * (-back - middle), mean, 0))) AS error
    FROM changes JOIN learned USING (uid) WHERE back <= 14 AND change IS NOT NULL
)
SELECT CASE grouping(state) WHEN 1 THEN 'nation' ELSE 'state' END AS level, state, count(*) AS days,
       sum(change)::BIGINT AS actual, sum(error) AS error, sum(plain_error) AS plain_error
FROM errors GROUP BY ROLLUP (state)
