-- Reference result of the load high water marks query.
WITH files AS (
    SELECT 'us' AS feed, file_name, min(file_time) AS arrived, count(*) AS rows, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS file_date
    FROM us_daily_reports GROUP BY file_name
    UNION ALL
    SELECT 'world', file_name, min(file_time), count(*), try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE
    FROM world_daily_reports GROUP BY file_name
), loaded AS (
    SELECT feed, file_name FROM files
    WHERE arrived <= TIMESTAMP '2021-03-01 12:00:00' AND file_date <= DATE '2021-03-01'
), us AS (
    SELECT try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS add_date FROM us_daily_reports
    WHERE Country_Region = 'US' AND file_name IN (SELECT file_name FROM loaded WHERE feed = 'us')
), world AS (
    SELECT try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS add_date FROM world_daily_reports
    WHERE Country_Region IS NOT NULL AND file_name IN (SELECT file_name FROM loaded WHERE feed = 'world')
    GROUP BY Country_Region, file_name
)
SELECT 'us' AS feed, max(add_date) AS mark, count(DISTINCT add_date) AS files, count(*) AS rows FROM us
UNION ALL
SELECT 'world', max(add_date), count(DISTINCT add_date), count(*) FROM world
