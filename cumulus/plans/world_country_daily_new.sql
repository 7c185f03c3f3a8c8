-- Reference result of the world country daily new query.
WITH world_fact AS (
    SELECT Country_Region AS country, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS last_update,
           (CASE WHEN count(Confirmed) = count(*) THEN sum(Confirmed) END)::BIGINT AS confirmed, (CASE WHEN count(Deaths) = count(*) THEN sum(Deaths) END)::BIGINT AS deaths,
           coalesce(CASE WHEN count(Recovered) = count(*) THEN sum(Recovered) END, 0)::BIGINT AS recovered, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS add_date
    FROM world_daily_reports WHERE Country_Region IS NOT NULL
    GROUP BY Country_Region, file_name
)
SELECT country, add_date,
       confirmed, (confirmed - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(confirmed) OVER w END)::BIGINT AS new_confirmed,
       deaths, (deaths - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(deaths) OVER w END)::BIGINT AS new_deaths,
       recovered, (recovered - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(recovered) OVER w END)::BIGINT AS new_recovered
FROM world_fact WINDOW w AS (PARTITION BY country ORDER BY add_date)
