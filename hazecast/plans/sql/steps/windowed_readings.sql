-- uses: dedup_readings
SELECT * FROM dedup_readings QUALIFY ts >= max(ts) OVER (PARTITION BY city) - INTERVAL 90 DAY
