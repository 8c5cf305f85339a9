-- uses: feature_cells, live_cells
WITH per_feature AS (
    SELECT
        feature_set, city, feature, nullif(100 * avg((value IS NULL)::INT), 100) AS null_pct,
        regexp_extract(feature, '^(temperature|humidity|precipitation|wind_speed|pressure|cloud_cover)') AS measure
    FROM (
        SELECT 'batch' AS feature_set, city, feature, value FROM feature_cells
        UNION ALL SELECT 'live', city, feature, value FROM live_cells
    )
    GROUP BY feature_set, city, feature
)
SELECT feature_set, city, measure, count(null_pct)::INT AS n_features, coalesce(avg(null_pct), 100) AS null_pct
FROM per_feature WHERE measure <> '' GROUP BY feature_set, city, measure
