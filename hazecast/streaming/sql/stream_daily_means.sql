-- uses: upsert_live, bands
SELECT d.*, coalesce(band, 'Unknown') AS band
FROM (
    SELECT city, ts::DATE AS reading_date, count(*) AS n_times, avg(COLUMNS('^(aqi|pm25|pm10|no2|o3|co|so2)$'))
    FROM upsert_live GROUP BY 1, 2
) d
LEFT JOIN bands ON aqi > above AND aqi <= up_to
