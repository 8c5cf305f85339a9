-- uses: feature_table
WITH pairs AS (
    SELECT city, 'pm25' AS predictor, pm25 AS x, aqi AS y FROM clean_readings
    UNION ALL
    SELECT city, predictor, x, aqi
    FROM (SELECT *, lag(aqi, 24) OVER (PARTITION BY city ORDER BY ts) AS aqi_24h_earlier FROM feature_table)
    UNPIVOT (x FOR predictor IN (temperature, humidity, precipitation, wind_speed, pressure, cloud_cover, aqi_24h_earlier))
), wanted AS (
    SELECT city, unnest([
        'pm25', 'temperature', 'humidity', 'precipitation', 'wind_speed', 'pressure', 'cloud_cover', 'aqi_24h_earlier'
    ]) AS predictor
    FROM readings GROUP BY city
)
SELECT
    city, predictor, count(x) AS n,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope, if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r,
    CASE WHEN round(r, 9) > 0 THEN 'higher' WHEN r IS NOT NULL THEN 'lower' END AS direction
FROM wanted LEFT JOIN (SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL) USING (city, predictor)
GROUP BY city, predictor
