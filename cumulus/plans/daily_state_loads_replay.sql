-- Reference result of the daily state loads replay query.
WITH RECURSIVE files AS (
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
), fact AS (
    SELECT Province_State AS province_state, Country_Region AS country_region,
           coalesce(Last_Update, CAST(try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS TIMESTAMP)) AS last_update,
           coalesce(Lat, 0)::DOUBLE AS lat, coalesce(Long_, 0)::DOUBLE AS long,
           coalesce(Confirmed, 0)::BIGINT AS confirmed, coalesce(Deaths, 0)::BIGINT AS deaths,
           coalesce(Recovered, 0)::BIGINT AS recovered, coalesce(Active, 0)::BIGINT AS active,
           coalesce(FIPS, 0)::INTEGER AS fips, coalesce(Incident_Rate, 0)::DOUBLE AS incident_rate,
           coalesce(Total_Test_Results, 0)::BIGINT AS total_test_results,
           coalesce(People_Hospitalized, 0)::BIGINT AS people_hospitalized,
           coalesce(Case_Fatality_Ratio, 0)::DOUBLE AS mortality_rate, coalesce(UID, 0)::BIGINT AS uid,
           ISO3 AS iso3, coalesce(Testing_Rate, 0)::DOUBLE AS testing_rate,
           coalesce(Hospitalization_Rate, 0)::DOUBLE AS hospitalization_rate,
           try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS add_date
    FROM us_daily_reports WHERE Country_Region = 'US' AND file_name IN (SELECT file_name FROM loaded)
)
SELECT * FROM fact
