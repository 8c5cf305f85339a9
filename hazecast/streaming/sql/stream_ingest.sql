-- uses: poll_bodies as bodies, payload_positions
WITH air AS (
    SELECT poll_id, city, polled_at, ts, aqi, pm25, pm10, no2, o3, co, so2, nh3
    FROM payload_positions WHERE feed = 'air_quality'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY poll_id ORDER BY aqi IS NULL, if(aqi IS NULL, -pos, abs(epoch_us(ts) - epoch_us(polled_at))), pos
    )
), weather AS (
    SELECT poll_id, temperature, humidity, precipitation, wind_speed, pressure, cloud_cover
    FROM payload_positions WHERE feed = 'weather' AND ts <= date_trunc('hour', polled_at)
    QUALIFY pos = max(pos) OVER (PARTITION BY poll_id)
)
SELECT * FROM air LEFT JOIN weather USING (poll_id)
