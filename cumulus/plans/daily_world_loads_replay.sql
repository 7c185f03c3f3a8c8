-- Reference result of the daily world loads replay query.
WITH RECURSIVE files AS (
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
), world_fact AS (
    SELECT Country_Region AS country, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS last_update,
           (CASE WHEN count(Confirmed) = count(*) THEN sum(Confirmed) END)::BIGINT AS confirmed, (CASE WHEN count(Deaths) = count(*) THEN sum(Deaths) END)::BIGINT AS deaths,
           coalesce(CASE WHEN count(Recovered) = count(*) THEN sum(Recovered) END, 0)::BIGINT AS recovered, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS add_date
    FROM world_daily_reports WHERE Country_Region IS NOT NULL AND file_name IN (SELECT file_name FROM loaded)
    GROUP BY Country_Region, file_name
)
SELECT * FROM world_fact
