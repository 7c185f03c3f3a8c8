-- Reference result of the jurisdiction list query.
WITH c AS (
    SELECT Province_State AS state, count(DISTINCT Admin2) AS counties, count(*) AS confirmed_series,
           count(*) FILTER (WHERE Admin2 IS NULL) AS unnamed_series
    FROM confirmed_wide GROUP BY 1
), d AS (SELECT Province_State AS state, count(*) AS deaths_series FROM deaths_wide GROUP BY 1)
SELECT coalesce(c.state, d.state) AS state, coalesce(counties, 0) AS counties,
       coalesce(confirmed_series, 0) AS confirmed_series, coalesce(deaths_series, 0) AS deaths_series,
       coalesce(unnamed_series, 0) AS unnamed_series, c.state IS NOT NULL AS in_confirmed
FROM c FULL JOIN d ON c.state = d.state
