-- Reference result of the missing report days query.
WITH files AS (
    SELECT 'us' AS feed, file_name, min(file_time) AS arrived, count(*) AS rows, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS file_date
    FROM us_daily_reports GROUP BY file_name
    UNION ALL
    SELECT 'world', file_name, min(file_time), count(*), try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE
    FROM world_daily_reports GROUP BY file_name
), span AS (
    SELECT feed, min(file_date) AS lo, max(file_date) AS hi FROM files GROUP BY feed
), days AS (
    SELECT feed, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM span
)
SELECT x.feed, x.d AS missing_date,
       (SELECT min(f.file_date) FROM files f WHERE f.feed = x.feed AND f.file_date > x.d) AS next_file_date
FROM days x WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.feed = x.feed AND f.file_date = x.d)
