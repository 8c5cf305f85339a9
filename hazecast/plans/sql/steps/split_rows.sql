-- uses: feature_cells
SELECT
    city, ts, bool_and(value IS NOT NULL) AS is_complete,
    row_number() OVER (PARTITION BY city ORDER BY ts) - 1 AS position, count(*) OVER (PARTITION BY city) AS n,
    CASE WHEN position < n * 8 // 10 THEN 'train' WHEN position < n * 9 // 10 THEN 'val' ELSE 'test' END AS data_split
FROM feature_cells WHERE is_feature GROUP BY city, ts
