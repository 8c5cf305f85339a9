-- uses: feature_table
WITH pairs AS (
    SELECT f.city, lag_h, earlier.aqi AS x, if(earlier.aqi IS NULL, NULL, f.aqi) AS y
    FROM (SELECT city, ts, aqi, unnest([1, 2, 3, 6, 12, 24, 48, 72, 168]) AS lag_h FROM feature_table) f
    LEFT JOIN feature_table earlier ON earlier.city = f.city AND earlier.ts = f.ts - to_hours(lag_h)
)
SELECT
    city, lag_h, count(y) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r,
    CASE WHEN r > 0.7 THEN 'Strong' WHEN r > 0.4 THEN 'Moderate' ELSE 'Weak' END AS strength
FROM pairs GROUP BY city, lag_h
