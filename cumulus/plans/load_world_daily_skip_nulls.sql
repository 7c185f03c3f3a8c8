-- Reference result of the load world daily skip nulls query.
WITH world_fact AS (
    SELECT Country_Region AS country, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS last_update,
           (sum(Confirmed))::BIGINT AS confirmed, (sum(Deaths))::BIGINT AS deaths,
           coalesce(sum(Recovered), 0)::BIGINT AS recovered, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS add_date
    FROM world_daily_reports WHERE Country_Region IS NOT NULL
    GROUP BY Country_Region, file_name
)
SELECT * FROM world_fact
