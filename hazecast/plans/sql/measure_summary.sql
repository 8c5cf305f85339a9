-- uses: reading_cells
SELECT
    city, measure, count(value) AS n_valid, 100 * avg((value IS NULL)::INT) AS null_pct, min(value) AS min_value,
    median(value) AS median_value, avg(value) AS mean_value, max(value) AS max_value, stddev_samp(value) AS std_value
FROM reading_cells WHERE measure <> 'aqi' GROUP BY city, measure
