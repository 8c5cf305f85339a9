-- uses: reading_cells
WITH strongest AS (
    SELECT city, measure AS top_measure, corr(value, row_aqi) AS top_r
    FROM reading_cells WHERE measure <> 'aqi' AND value IS NOT NULL AND row_aqi IS NOT NULL
    GROUP BY city, measure HAVING min(value) < max(value) AND min(row_aqi) < max(row_aqi)
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY round(abs(top_r), 9) DESC, measure) = 1
), overview AS (
    SELECT
        city, count(DISTINCT reading_id) AS n_rows, count(DISTINCT ts) AS n_times, min(ts) AS first_ts, max(ts) AS last_ts,
        count(*) - count(value) AS n_null_cells, min(row_aqi) AS aqi_min, avg(row_aqi) AS aqi_mean, max(row_aqi) AS aqi_max,
        first(ts ORDER BY row_aqi DESC, ts) FILTER (row_aqi IS NOT NULL) AS worst_ts
    FROM reading_cells GROUP BY city
)
SELECT * FROM overview LEFT JOIN strongest USING (city)
