-- Reference result of the state load rejects query.
SELECT file_name, try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS add_date,
       CASE WHEN Country_Region IS NULL THEN 'no country' WHEN Country_Region <> 'US' THEN 'not US' ELSE 'no report date' END AS reason,
       Province_State AS province_state, Country_Region AS country_region, FIPS AS fips, UID AS uid,
       Confirmed AS confirmed
FROM us_daily_reports WHERE Country_Region IS NULL OR Country_Region <> 'US'
   OR try_strptime(substr(file_name, 1, 10), '%m-%d-%Y') IS NULL
