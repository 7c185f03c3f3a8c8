-- Reference result of the report file inventory query.
WITH files AS (
    SELECT 'us' AS feed, file_name, min(file_time) AS arrived, count(*) AS rows, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS file_date
    FROM us_daily_reports GROUP BY file_name
    UNION ALL
    SELECT 'world', file_name, min(file_time), count(*), try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE
    FROM world_daily_reports GROUP BY file_name
)
SELECT feed, file_name, file_date, arrived, rows,
       CASE WHEN file_date IS NOT NULL THEN greatest(CAST(arrived AS DATE) - (file_date + 1), 0) END::INTEGER AS days_late
FROM files
