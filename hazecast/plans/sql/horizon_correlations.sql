-- uses: feature_cells
WITH labels AS (
    SELECT city, ts, regexp_extract(feature, '\d+')::INT AS horizon_h, value AS delta
    FROM feature_cells WHERE feature LIKE 'aqi_delta%' AND value IS NOT NULL
), strengths AS (
    SELECT horizon_h, feature, abs(corr(value, delta)) AS abs_r
    FROM feature_cells JOIN labels USING (city, ts)
    WHERE value IS NOT NULL AND (is_feature OR feature IN ('is_imputed', 'is_long_gap'))
    GROUP BY horizon_h, feature HAVING min(value) < max(value) AND min(delta) < max(delta)
)
SELECT
    horizon_h, (row_number() OVER (PARTITION BY horizon_h ORDER BY round(abs_r, 9) DESC, feature))::INT AS corr_rank,
    feature, abs_r, regexp_replace(feature, '_(lag|rolling|change)_.*', '') AS base_name,
    CASE
        WHEN base_name = 'aqi' THEN 'aqi'
        WHEN base_name IN ('pm25', 'pm10') THEN 'pm'
        WHEN base_name IN ('temperature', 'humidity', 'precipitation', 'wind_speed', 'pressure', 'cloud_cover') THEN 'weather'
        ELSE 'other'
    END AS feature_group
FROM strengths
QUALIFY corr_rank <= 15
