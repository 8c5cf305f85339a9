-- uses: online_numbers, live_cells, poll_bodies as bodies, payload_positions
WITH answered AS (
    SELECT city FROM online_numbers WHERE field_name = 'aqi' AND number <> 0
), direct AS (
    SELECT
        city, aqi, pm25, pm10, no2, o3, co, so2, hour(polled_at) AS hour, day(polled_at) AS day,
        month(polled_at) AS month, isodow(polled_at) - 1 AS day_of_week, (isodow(polled_at) > 5)::INT AS is_weekend
    FROM payload_positions ANTI JOIN answered USING (city) ANTI JOIN live_readings USING (city)
    WHERE feed = 'air_quality'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY city ORDER BY polled_at DESC, poll_id DESC, abs(epoch_us(ts) - epoch_us(polled_at)), pos
    )
)
SELECT city, field_name AS feature, 'online' AS source, number AS feature_value
FROM online_numbers SEMI JOIN answered USING (city) WHERE number IS NOT NULL AND field_name <> '_timestamp'
UNION ALL
SELECT city, feature, 'live', value FROM live_cells ANTI JOIN answered USING (city)
QUALIFY ts = max(ts) OVER (PARTITION BY city) AND value IS NOT NULL
UNION ALL
SELECT city, feature, 'direct', value FROM direct UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (city))))
