-- Reference result of the rate fill positions query.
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
), r AS (
    SELECT 'incidence' AS measure, abbr, region, incident_rate AS rate FROM (SELECT d.abbr, d.name, d.fips, f.incident_rate, lower(d.name) AS region
FROM fact f JOIN state_dim d ON f.fips = d.fips
WHERE f.add_date = (SELECT max(add_date) FROM fact))
    UNION ALL
    SELECT 'mortality', abbr, region, mortality_rate FROM (SELECT d.abbr, d.name, d.fips, f.mortality_rate, lower(d.name) AS region
FROM fact f JOIN state_dim d ON f.fips = d.fips
WHERE f.add_date = (SELECT max(add_date) FROM fact))
), m AS (SELECT measure, max(abs(rate)) AS m FROM r GROUP BY measure)
SELECT r.measure, abbr, region, rate, CASE WHEN m.m = 0 THEN 0.5 ELSE 0.5 + rate / (2 * m.m) END AS position
FROM r JOIN m ON r.measure = m.measure
