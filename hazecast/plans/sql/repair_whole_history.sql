-- uses: repair_series, dedup_readings as windowed_readings
SELECT
    * EXCLUDE (is_long_gap, position, n), is_long_gap,
    CASE WHEN position < n * 8 // 10 THEN 'train' WHEN position < n * 9 // 10 THEN 'val' ELSE 'test' END AS data_split
FROM repair_series JOIN (
    SELECT
        city, ts, gap_hours,
        row_number() OVER (PARTITION BY city ORDER BY ts) - 1 AS position, count(*) OVER (PARTITION BY city) AS n
    FROM repaired_cells WHERE measure = 'aqi'
) USING (city, ts)
