-- Reference result of the lost late files query.
SELECT * FROM (WITH RECURSIVE files AS (
    SELECT file_name, min(file_time) AS arrived, count(*) AS rows, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS file_date
    FROM us_daily_reports GROUP BY file_name
), runs(day, mark_before, mark_after) AS (
    SELECT DATE '2020-04-13', NULL::DATE,
           (SELECT max(file_date) FROM files WHERE arrived <= DATE '2020-04-13' + INTERVAL 12 HOUR AND file_date <= DATE '2020-04-13')
    UNION ALL
    SELECT (day + 1)::DATE, mark_after,
           coalesce((SELECT max(f.file_date) FROM files f
                     WHERE f.arrived <= (day + 1)::DATE + INTERVAL 12 HOUR AND f.file_date <= day + 1
                       AND (mark_after IS NULL OR f.file_date > mark_after)), mark_after)
    FROM runs WHERE day < DATE '2021-08-20'
), loaded AS (
    SELECT DISTINCT f.file_name FROM files f JOIN runs r
      ON f.arrived <= r.day + INTERVAL 12 HOUR AND f.file_date <= r.day
     AND (r.mark_before IS NULL OR f.file_date > r.mark_before)
)
SELECT 'us' AS feed, f.file_name, f.file_date, f.arrived,
       (SELECT r.mark_before FROM runs r WHERE r.day + INTERVAL 12 HOUR >= f.arrived ORDER BY r.day LIMIT 1) AS mark_at_arrival,
       f.rows
FROM files f WHERE f.file_name NOT IN (SELECT file_name FROM loaded))
UNION ALL
SELECT * FROM (WITH RECURSIVE files AS (
    SELECT file_name, min(file_time) AS arrived, count(*) AS rows, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS file_date
    FROM world_daily_reports GROUP BY file_name
), runs(day, mark_before, mark_after) AS (
    SELECT DATE '2020-01-23', NULL::DATE,
           (SELECT max(file_date) FROM files WHERE arrived <= DATE '2020-01-23' + INTERVAL 12 HOUR AND file_date <= DATE '2020-01-23')
    UNION ALL
    SELECT (day + 1)::DATE, mark_after,
           coalesce((SELECT max(f.file_date) FROM files f
                     WHERE f.arrived <= (day + 1)::DATE + INTERVAL 12 HOUR AND f.file_date <= day + 1
                       AND (mark_after IS NULL OR f.file_date > mark_after)), mark_after)
    FROM runs WHERE day < DATE '2021-08-20'
), loaded AS (
    SELECT DISTINCT f.file_name FROM files f JOIN runs r
      ON f.arrived <= r.day + INTERVAL 12 HOUR AND f.file_date <= r.day
     AND (r.mark_before IS NULL OR f.file_date > r.mark_before)
)
SELECT 'world' AS feed, f.file_name, f.file_date, f.arrived,
       (SELECT r.mark_before FROM runs r WHERE r.day + INTERVAL 12 HOUR >= f.arrived ORDER BY r.day LIMIT 1) AS mark_at_arrival,
       f.rows
FROM files f WHERE f.file_name NOT IN (SELECT file_name FROM loaded))
