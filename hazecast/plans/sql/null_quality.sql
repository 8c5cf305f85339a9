-- uses: backfill_history
SELECT
    city, measure, count(*) AS n_rows, count(*) - count(value) AS n_null,
    100 * n_null / n_rows AS null_pct, null_pct > 30 AS is_flagged
FROM backfill_history
UNPIVOT INCLUDE NULLS (value FOR measure IN (aqi, pm25, temperature, humidity, precipitation, wind_speed))
GROUP BY city, measure
