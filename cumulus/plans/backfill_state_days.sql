-- Reference result of the backfill state days query.
WITH fact AS (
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
    FROM us_daily_reports WHERE Country_Region = 'US'
)
SELECT * FROM fact
