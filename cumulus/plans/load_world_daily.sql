-- Reference result of the load world daily query.
WITH world_fact AS (
    SELECT Country_Region AS country, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS last_update,
           (CASE WHEN count(Confirmed) = count(*) THEN sum(Confirmed) END)::BIGINT AS confirmed, (CASE WHEN count(Deaths) = count(*) THEN sum(Deaths) END)::BIGINT AS deaths,
           coalesce(CASE WHEN count(Recovered) = count(*) THEN sum(Recovered) END, 0)::BIGINT AS recovered, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS add_date
    FROM world_daily_reports WHERE Country_Region IS NOT NULL
    GROUP BY Country_Region, file_name
)
SELECT * FROM world_fact
