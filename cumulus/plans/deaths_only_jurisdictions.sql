-- Reference result of the deaths only jurisdictions query.
SELECT 'state' AS level, Province_State AS state, NULL::VARCHAR AS county, count(*) AS rows
FROM deaths_wide WHERE Province_State NOT IN (SELECT Province_State FROM confirmed_wide)
GROUP BY ALL
UNION ALL
SELECT 'county', d.Province_State, d.Admin2, count(*)
FROM deaths_wide d WHERE d.Admin2 IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM confirmed_wide c WHERE c.Province_State = d.Province_State AND c.Admin2 = d.Admin2)
GROUP BY ALL
