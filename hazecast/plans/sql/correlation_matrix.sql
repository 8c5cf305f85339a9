-- uses: reading_cells
WITH air AS (
    SELECT * FROM reading_cells WHERE measure IN ('aqi', 'pm25', 'pm10', 'no2', 'o3', 'co', 'so2')
), pairs AS (
    SELECT
        a.city, a.measure AS measure_a, b.measure AS measure_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM air a JOIN air b USING (reading_id)
)
SELECT city, measure_a, measure_b, count(x) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM pairs GROUP BY city, measure_a, measure_b
