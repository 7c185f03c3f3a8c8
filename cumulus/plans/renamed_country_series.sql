-- Names of one country share a place; chains of such names belong together.
WITH RECURSIVE places AS (
    SELECT DISTINCT Country_Region AS name, Province_State, Admin2, Lat, Long_
    FROM world_daily_reports
    WHERE Country_Region IS NOT NULL AND Lat IS NOT NULL AND Long_ IS NOT NULL AND NOT (Lat = 0 AND Long_ = 0)
), linked AS (
    SELECT DISTINCT a.name, b.name AS other
    FROM places a
    JOIN places b ON a.Province_State IS NOT DISTINCT FROM b.Province_State AND a.Admin2 IS NOT DISTINCT FROM b.Admin2
                 AND a.Lat = b.Lat AND a.Long_ = b.Long_
), last_used AS (
    SELECT Country_Region AS name, max(try_strptime(file_name, '%m-%d-%Y.csv')::DATE) AS last
    FROM world_daily_reports WHERE Country_Region IS NOT NULL GROUP BY ALL
), reached AS (
    SELECT name, name AS other FROM last_used
    UNION
    SELECT r.name, l.other FROM reached r JOIN linked l ON r.other = l.name
), names AS (
    SELECT r.name, first(r.other ORDER BY u.last DESC, r.other) AS country, count(*) AS names
    FROM reached r JOIN last_used u ON r.other = u.name
    GROUP BY r.name
), fact AS (
    SELECT Country_Region AS name, strptime(file_name, '%m-%d-%Y.csv')::DATE AS add_date,
           CASE WHEN count(Confirmed) = count(*) THEN sum(Confirmed) END AS confirmed,
           CASE WHEN count(Deaths) = count(*) THEN sum(Deaths) END AS deaths
    FROM world_daily_reports WHERE Country_Region IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT country, names, add_date,
           CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS confirmed,
           CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS deaths
    FROM fact JOIN names USING (name) GROUP BY ALL
)
SELECT country, names, add_date,
       confirmed::BIGINT AS confirmed, (confirmed - lag(confirmed, 1, 0) OVER series)::BIGINT AS new_confirmed,
       deaths::BIGINT AS deaths, (deaths - lag(deaths, 1, 0) OVER series)::BIGINT AS new_deaths
FROM totals
WINDOW series AS (PARTITION BY country ORDER BY add_date)
