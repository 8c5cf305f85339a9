-- uses: clean_readings
SELECT
    column_name,
    CASE column_name WHEN 'reading_id' THEN 'bigint' WHEN 'city' THEN 'string' WHEN 'ts' THEN 'timestamp_ntz' ELSE 'double' END
        AS data_type,
    n[1] AS n_rows, n[1] - n[2] AS n_null, 100 * n_null / nullif(n_rows, 0) AS null_pct, n[3] AS n_distinct
FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM clean_readings)
UNPIVOT (n FOR column_name IN (COLUMNS(*)))
