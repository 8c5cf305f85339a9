-- uses: feature_names, feature_cells, live_cells
WITH pairs AS (
    SELECT feature, b.value AS trained, l.value AS served
    FROM feature_cells b SEMI JOIN live_rows USING (city, ts) LEFT JOIN live_cells l USING (city, ts, feature)
    WHERE b.value IS NOT NULL
)
SELECT
    feature, NOT regexp_matches(feature, '^(pm25|pm10|no2|o3|co|so2)_lag_(6|24)h|_change_6h') AS in_live,
    count(trained) AS n_pairs, count(trained) - count(served) AS n_missing,
    avg(abs(trained - served)) AS mean_abs_diff, max(abs(trained - served)) AS max_abs_diff
FROM feature_names LEFT JOIN pairs USING (feature)
GROUP BY feature
