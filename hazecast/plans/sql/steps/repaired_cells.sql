-- uses: windowed_readings
WITH recent AS (
    SELECT * EXCLUDE (reading_id, nh3, n_copies) FROM windowed_readings
), grid AS (
    SELECT * FROM (SELECT city, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM recent GROUP BY city)
    LEFT JOIN recent USING (city, ts)
), cells AS (
    SELECT *, last_value(observed IGNORE NULLS) OVER (PARTITION BY city, measure ORDER BY ts ROWS 6 PRECEDING) AS carried
    FROM grid UNPIVOT INCLUDE NULLS (observed FOR measure IN (COLUMNS(* EXCLUDE (city, ts))))
), medians AS (
    SELECT city, measure, (quantile_disc(carried, 0.5) - quantile_disc(-carried, 0.5)) / 2 AS middle
    FROM cells GROUP BY city, measure
), islands AS (
    SELECT city, ts, max((observed IS NULL)::INT) AS is_imputed,
        sum(1 - max((observed IS NULL)::INT)) OVER (PARTITION BY city ORDER BY ts) AS island
    FROM cells GROUP BY city, ts
), flags AS (
    SELECT
        city, ts, is_imputed, (sum(is_imputed) OVER (PARTITION BY city, island))::BIGINT AS gap_hours,
        (gap_hours > 6)::INT AS is_long_gap
    FROM islands
)
SELECT *, coalesce(carried, middle) AS filled, measure IN ('no2', 'o3', 'co', 'so2') AND filled < 0 AS is_clipped
FROM cells JOIN medians USING (city, measure) JOIN flags USING (city, ts)
