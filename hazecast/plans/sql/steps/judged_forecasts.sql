-- uses: dedup_readings
SELECT f.*, r.aqi AS actual, least(greatest(aqi_now + predicted_delta, 0), 500) AS forecast
FROM (SELECT DISTINCT * FROM forecast_log) f
JOIN dedup_readings r ON r.city = f.city AND r.ts = f.ts + to_hours(horizon_h)
WHERE r.aqi IS NOT NULL AND NOT isnan(aqi_now) AND NOT isnan(predicted_delta)
