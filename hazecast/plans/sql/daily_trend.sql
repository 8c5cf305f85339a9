-- uses: clean_readings, bands
SELECT
    city, reading_date, aqi_mean, coalesce(band, 'Unknown') AS band,
    if(count(aqi_mean) OVER w = 30, avg(aqi_mean) OVER w, NULL) AS aqi_rolling_30
FROM (SELECT city, ts::DATE AS reading_date, avg(aqi) AS aqi_mean FROM clean_readings GROUP BY ALL)
LEFT JOIN bands ON aqi_mean > above AND aqi_mean <= up_to
WINDOW w AS (PARTITION BY city ORDER BY reading_date ROWS 29 PRECEDING)
