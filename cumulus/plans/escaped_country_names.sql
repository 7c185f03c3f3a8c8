-- Reference result of the escaped country names query.
SELECT DISTINCT Country_Region AS country, replace(Country_Region, '''', '''''') AS escaped,
       (length(Country_Region) - length(replace(Country_Region, '''', '')))::INTEGER AS quotes
FROM world_daily_reports WHERE Country_Region IS NOT NULL
