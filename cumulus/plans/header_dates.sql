-- Reference result of the header dates query.
WITH h AS (
    SELECT 'confirmed_wide' AS table_name, column_name AS header FROM (DESCRIBE confirmed_wide)
    UNION ALL SELECT 'deaths_wide', column_name FROM (DESCRIBE deaths_wide)
), p AS (
    SELECT table_name, header, try_strptime(substr(header, 3), '%Y_%m_%d')::DATE AS rpt_date
    FROM h WHERE regexp_matches(header, '^d_\d{4}_\d{2}_\d{2}$')
)
SELECT table_name, header, rpt_date, strftime(rpt_date, '%Y-%m-%d') AS iso, strftime(rpt_date, '%m/%d/%y') AS short
FROM p WHERE rpt_date IS NOT NULL
