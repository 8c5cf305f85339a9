-- uses: clean_readings
SELECT city, ts, * EXCLUDE (city, ts), count(*) OVER (PARTITION BY city, ts) AS n_copies
FROM clean_readings
QUALIFY reading_id = min(reading_id) OVER (PARTITION BY city, ts)
