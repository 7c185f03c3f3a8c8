-- Reference result of the table profile query.
SELECT 'confirmed_wide' AS table_name, c.column_index::INTEGER AS position, c.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE lower(c.data_type) END AS column_type,
       n.non_null::BIGINT AS non_null, (SELECT count(*) FROM confirmed_wide) AS rows
FROM duckdb_columns() c
JOIN (FROM (SELECT count(COLUMNS(*)) FROM confirmed_wide) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))) n
  ON n.column_name = c.column_name
WHERE c.table_name = 'confirmed_wide'
UNION ALL
SELECT 'deaths_wide' AS table_name, c.column_index::INTEGER AS position, c.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE lower(c.data_type) END AS column_type,
       n.non_null::BIGINT AS non_null, (SELECT count(*) FROM deaths_wide) AS rows
FROM duckdb_columns() c
JOIN (FROM (SELECT count(COLUMNS(*)) FROM deaths_wide) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))) n
  ON n.column_name = c.column_name
WHERE c.table_name = 'deaths_wide'
