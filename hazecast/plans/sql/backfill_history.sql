-- uses: decode_responses
WITH firsts AS (
    SELECT * FROM decode_responses
    QUALIFY row_number() OVER (PARTITION BY feed, city, ts ORDER BY response_id, pos) = 1
)
SELECT
    a.ts, a.city, a.aqi, a.pm25, a.pm10, a.no2, a.o3, a.co, a.so2, a.nh3,
    w.temperature, w.humidity, w.precipitation, w.wind_speed, w.pressure, w.cloud_cover
FROM firsts a
LEFT JOIN firsts w ON w.feed = 'weather' AND w.city = a.city AND w.ts = a.ts
WHERE a.feed = 'air_quality'
