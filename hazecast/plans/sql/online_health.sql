-- uses: online_numbers, feature_names
SELECT
    city, count(field_name) > 0 AS has_record,
    count(number) FILTER (field_name <> '_timestamp') AS n_populated,
    96 - count(number) FILTER (feature IS NOT NULL) AS n_missing,
    n_populated < 50 AS is_cold_start,
    make_timestamp(1000000 * floor(max(number) FILTER (
        field_name = '_timestamp' AND number >= 0 AND number < epoch(TIMESTAMP '10000-01-01')
    ))::BIGINT) AS updated_at,
    date_diff('second', TIMESTAMP '2025-02-16 20:30', updated_at + INTERVAL 2 HOUR) AS seconds_to_expiry
FROM locations LEFT JOIN online_numbers USING (city) LEFT JOIN feature_names ON feature = field_name
GROUP BY city
