-- Reference result of the load world daily filled measures query.
WITH world_fact AS (
    SELECT Country_Region AS country, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS last_update,
           (sum(coalesce(Confirmed, 0)))::BIGINT AS confirmed, (sum(coalesce(Deaths, 0)))::BIGINT AS deaths,
           coalesce(sum(coalesce(Recovered, 0)), 0)::BIGINT AS recovered, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS add_date
    FROM world_daily_reports WHERE Country_Region IS NOT NULL
    GROUP BY Country_Region, file_name
)
SELECT * FROM world_fact
