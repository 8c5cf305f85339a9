-- uses: clean_readings
SELECT
    city, count(aqi) AS n_valid, 100 * count(aqi) / count(*) AS valid_pct,
    min(aqi) AS aqi_min, max(aqi) AS aqi_max, avg(aqi) AS aqi_mean, median(aqi) AS aqi_median, stddev_samp(aqi) AS aqi_std,
    CASE WHEN n_valid < 3 THEN NULL WHEN aqi_min = aqi_max THEN 0 ELSE skewness(deviation) END AS aqi_skew,
    count(*) FILTER (aqi >= 100) AS n_ge_100, 100 * n_ge_100 / nullif(n_valid, 0) AS pct_ge_100,
    count(*) FILTER (aqi >= 150) AS n_ge_150, 100 * n_ge_150 / nullif(n_valid, 0) AS pct_ge_150,
    count(*) FILTER (aqi >= 200) AS n_ge_200, 100 * n_ge_200 / nullif(n_valid, 0) AS pct_ge_200,
    count(*) FILTER (aqi >= 300) AS n_ge_300, 100 * n_ge_300 / nullif(n_valid, 0) AS pct_ge_300,
    count(*) FILTER (aqi >= 500) AS n_ge_500
FROM (SELECT city, aqi, aqi - avg(aqi) OVER (PARTITION BY city) AS deviation FROM clean_readings)
GROUP BY city
