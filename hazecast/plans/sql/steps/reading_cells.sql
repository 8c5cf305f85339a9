-- uses: clean_readings
SELECT * FROM (SELECT *, aqi AS row_aqi FROM clean_readings)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (reading_id, city, ts, row_aqi))))
