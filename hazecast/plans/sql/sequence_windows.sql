-- uses: fold_rows, feature_cells
SELECT
    city, ts AS end_ts, data_split, min(ts) OVER w AS start_ts, list(aqi::FLOAT) OVER w AS aqi_steps,
    avg(row_mean) OVER w AS window_mean, COLUMNS('^aqi_delta')
FROM feature_table
JOIN fold_rows USING (city, ts)
JOIN (
    SELECT city, ts, avg(value) AS row_mean, count(value) AS n_values FROM feature_cells WHERE is_feature GROUP BY city, ts
) USING (city, ts)
WHERE fold = 0
WINDOW w AS (PARTITION BY city, data_split ORDER BY ts ROWS 23 PRECEDING)
QUALIFY sum(n_values) OVER w = 24 * 96
