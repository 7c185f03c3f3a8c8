-- Reference result of the pending report files query.
WITH files AS (
    SELECT 'us' AS feed, file_name, min(file_time) AS arrived, count(*) AS rows, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS file_date
    FROM us_daily_reports GROUP BY file_name
    UNION ALL
    SELECT 'world', file_name, min(file_time), count(*), try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE
    FROM world_daily_reports GROUP BY file_name
), days AS (
    SELECT feed, unnest(generate_series(DATE '2021-07-01', DATE '2021-08-10', INTERVAL 1 DAY))::DATE AS file_date
    FROM (SELECT DISTINCT feed FROM files)
)
SELECT d.feed, d.file_date, strftime(d.file_date, '%m-%d-%Y') || '.csv' AS file_name,
       EXISTS (SELECT 1 FROM files f WHERE f.feed = d.feed AND f.file_name = strftime(d.file_date, '%m-%d-%Y') || '.csv') AS available
FROM days d
