-- uses: feature_cells
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY round(abs(r), 9) DESC, column_name))::INT AS corr_rank, column_name, r
FROM (
    SELECT city, feature AS column_name, corr(value, aqi) AS r
    FROM feature_cells JOIN (SELECT city, ts, aqi FROM feature_table) USING (city, ts)
    WHERE feature <> 'aqi' AND value IS NOT NULL AND aqi IS NOT NULL
    GROUP BY city, feature HAVING min(value) < max(value) AND min(aqi) < max(aqi)
)
QUALIFY corr_rank <= 15
