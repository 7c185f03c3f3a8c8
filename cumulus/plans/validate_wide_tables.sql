-- Reference result of the validate wide tables query.
SELECT 'confirmed_wide' AS table_name, rule, failing::BIGINT AS failing, failing = 0 AS ok FROM (
    SELECT (SELECT count(*) FROM confirmed_wide WHERE UID IS NULL) AS uid_null,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM confirmed_wide WHERE UID IS NOT NULL GROUP BY UID) WHERE n > 1) AS uid_repeated,
           (SELECT count(*) FROM confirmed_wide WHERE Province_State IS NULL) AS state_null,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM confirmed_wide GROUP BY Province_State, Admin2) WHERE n > 1) AS series_repeated,
           (SELECT count(*) FROM confirmed_wide UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$'))) WHERE v IS NULL) AS cell_null,
           (SELECT count(*) FROM duckdb_columns() WHERE table_name = 'confirmed_wide'
              AND column_name NOT IN ('UID', 'iso2', 'iso3', 'code3', 'FIPS', 'Admin2', 'Province_State',
                                      'Country_Region', 'Lat', 'Long_', 'Combined_Key', 'Population')
              AND try_strptime(CASE WHEN regexp_matches(column_name, '^d_\d{4}_\d{2}_\d{2}$') THEN substr(column_name, 3) END, '%Y_%m_%d') IS NULL) AS bad_header
) UNPIVOT (failing FOR rule IN (uid_null, uid_repeated, state_null, series_repeated, cell_null, bad_header))
UNION ALL
SELECT 'deaths_wide' AS table_name, rule, failing::BIGINT AS failing, failing = 0 AS ok FROM (
    SELECT (SELECT count(*) FROM deaths_wide WHERE UID IS NULL) AS uid_null,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM deaths_wide WHERE UID IS NOT NULL GROUP BY UID) WHERE n > 1) AS uid_repeated,
           (SELECT count(*) FROM deaths_wide WHERE Province_State IS NULL) AS state_null,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM deaths_wide GROUP BY Province_State, Admin2) WHERE n > 1) AS series_repeated,
           (SELECT count(*) FROM deaths_wide UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS('^d_\d{4}_\d{2}_\d{2}$'))) WHERE v IS NULL) AS cell_null,
           (SELECT count(*) FROM duckdb_columns() WHERE table_name = 'deaths_wide'
              AND column_name NOT IN ('UID', 'iso2', 'iso3', 'code3', 'FIPS', 'Admin2', 'Province_State',
                                      'Country_Region', 'Lat', 'Long_', 'Combined_Key', 'Population')
              AND try_strptime(CASE WHEN regexp_matches(column_name, '^d_\d{4}_\d{2}_\d{2}$') THEN substr(column_name, 3) END, '%Y_%m_%d') IS NULL) AS bad_header
) UNPIVOT (failing FOR rule IN (uid_null, uid_repeated, state_null, series_repeated, cell_null, bad_header))
