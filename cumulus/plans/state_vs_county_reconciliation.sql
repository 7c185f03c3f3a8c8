-- Reference result of the state vs county reconciliation query.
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
), long AS (
    SELECT 'confirmed' AS measure, UID AS uid, FIPS AS fips, Admin2 AS county, Province_State AS state,
           try_strptime(substr(header, 3), '%Y_%m_%d')::DATE AS rpt_date, value
    FROM confirmed_wide UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$')))
    UNION ALL
    SELECT 'deaths', UID, FIPS, Admin2, Province_State,
           try_strptime(substr(header, 3), '%Y_%m_%d')::DATE, value
    FROM deaths_wide UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$')))
), r AS (
    SELECT province_state AS state, add_date AS report_date, sum(confirmed)::BIGINT AS reported, count(*) AS report_rows
    FROM fact WHERE province_state IS NOT NULL GROUP BY ALL
), s AS (
    SELECT state, rpt_date, sum(value)::BIGINT AS series_sum FROM long WHERE measure = 'confirmed' GROUP BY ALL
)
SELECT r.state, r.report_date, r.reported, r.report_rows, s.series_sum, (r.reported - s.series_sum)::BIGINT AS difference
FROM r LEFT JOIN s ON r.state = s.state AND r.report_date = s.rpt_date
