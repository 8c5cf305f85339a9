-- uses: clean_readings
SELECT city, dimension, bucket::INT AS bucket, count(aqi) AS n, avg(aqi) AS aqi_mean, stddev_samp(aqi) AS aqi_std
FROM (SELECT city, aqi, hour(ts) AS hour, isodow(ts) - 1 AS day_of_week, month(ts) AS month FROM clean_readings)
UNPIVOT (bucket FOR dimension IN (hour, day_of_week, month))
GROUP BY ALL
