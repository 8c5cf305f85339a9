-- uses: dedup_readings
SELECT q.*, r.ts AS reading_ts, aqi, pm25, pm10, no2, o3, co, so2, nh3
FROM (SELECT DISTINCT * FROM feature_requests) q
LEFT JOIN dedup_readings r ON r.city = q.city AND r.ts::DATE = q.ts::DATE
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id
    ORDER BY aqi IS NULL, if(aqi IS NULL, -epoch_us(r.ts), abs(epoch_us(r.ts) - epoch_us(q.ts))), r.ts
)
