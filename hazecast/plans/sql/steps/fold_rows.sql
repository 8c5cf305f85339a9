-- uses: feature_table
SELECT * FROM (
    SELECT city, ts, fold, CASE
        WHEN fold = 0 THEN CASE WHEN position < c * 9 // 10 THEN 'train' WHEN position < c THEN 'val' ELSE 'test' END
        WHEN position < fold * (c // 6) THEN 'train'
        WHEN position < (fold + 1) * (c // 6) THEN 'val'
    END AS data_split
    FROM (
        SELECT *, n - n // 10 AS c, unnest([0, 1, 2, 3, 4, 5]) AS fold
        FROM (
            SELECT city, ts, row_number() OVER (PARTITION BY city ORDER BY ts) - 1 AS position, count(*) OVER (PARTITION BY city) AS n
            FROM feature_table WHERE COLUMNS('^aqi_delta') IS NOT NULL
        )
    )
)
WHERE data_split IS NOT NULL
