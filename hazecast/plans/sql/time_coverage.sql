-- uses: reading_distances
SELECT
    city, min(ts) AS first_ts, max(ts) AS last_ts, sum(n_copies)::BIGINT AS n_rows,
    (epoch_us(last_ts) - epoch_us(first_ts)) // 3600000000 + 1 AS expected_hours,
    100 * n_rows / expected_hours AS coverage_pct, n_rows - count(*) AS n_duplicates,
    count(*) FILTER (gap_hours > 1) AS n_gaps, max(gap_hours) FILTER (gap_hours > 1) AS largest_gap_hours,
    coalesce(sum(gap_hours - 1) FILTER (gap_hours > 1), 0) AS missing_hours
FROM reading_distances
GROUP BY city
