-- Reference result of the choropleth as of query.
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
), rates AS (SELECT d.abbr, d.name, d.fips, f.incident_rate, lower(d.name) AS region FROM fact f JOIN state_dim d ON f.fips = d.fips WHERE f.add_date = DATE '2020-12-01'), proj AS (
    SELECT (sin(radians(39)) + sin(radians(45))) / 2 AS n,
           cos(radians(39)) ^ 2 + (sin(radians(39)) + sin(radians(45))) * sin(radians(39)) AS cc
), joined AS (
    SELECT o.region, o."group", o."order", (sqrt(p.cc - 2 * p.n * sin(radians(o.lat))) / p.n) * sin((p.n * radians(o.long + 96))) AS x, (sqrt(p.cc - 2 * p.n * sin(radians(23))) / p.n) - (sqrt(p.cc - 2 * p.n * sin(radians(o.lat))) / p.n) * cos((p.n * radians(o.long + 96))) AS y, r.incident_rate AS rate
    FROM state_outlines o CROSS JOIN proj p LEFT JOIN rates r ON o.region = r.region
)
SELECT region, "group", "order", x, y, rate,
       CASE WHEN rate IS NULL THEN NULL
            WHEN (SELECT max(abs(rate)) FROM joined) = 0 THEN 0.5
            ELSE 0.5 + rate / (2 * (SELECT max(abs(rate)) FROM joined)) END AS fill_position
FROM joined
