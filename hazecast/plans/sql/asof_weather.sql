-- uses: dedup_readings
SELECT q.*, r.ts AS weather_ts, temperature, humidity, precipitation, wind_speed, pressure, cloud_cover
FROM (SELECT DISTINCT * FROM feature_requests) q
ASOF LEFT JOIN dedup_readings r ON r.city = q.city AND date_trunc('hour', q.ts) >= r.ts
