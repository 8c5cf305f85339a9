-- uses: dedup_readings
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY aqi DESC, ts))::INT AS worst_rank, ts, aqi, pm25, pm10
FROM dedup_readings WHERE aqi IS NOT NULL
QUALIFY worst_rank <= 10
