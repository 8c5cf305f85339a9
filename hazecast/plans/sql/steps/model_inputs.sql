-- uses: production_models
-- Reads `known_cells`, the non-null features of each city and time, and completes them for every production model.
WITH typical(measure, value) AS (VALUES
    ('aqi', 69), ('pm25', 15), ('pm10', 30), ('no2', 10), ('o3', 50), ('co', 0.5), ('so2', 5),
    ('temperature', 29), ('humidity', 60), ('wind_speed', 10), ('pressure', 1010), ('cloud_cover', 20)
), layout AS (
    SELECT horizon_h, unnest(range(len(features)))::INT AS pos, unnest(features) AS feature
    FROM production_models JOIN model_artifacts USING (run_id)
), wanted AS (
    SELECT city, ts, unnest((SELECT list(layout) FROM layout), recursive := true) FROM known_cells GROUP BY city, ts
)
SELECT w.*, coalesce(own.value, CASE w.feature
    WHEN 'hour' THEN hour(w.ts) WHEN 'day' THEN day(w.ts) WHEN 'month' THEN month(w.ts)
    WHEN 'day_of_week' THEN isodow(w.ts) - 1 WHEN 'is_weekend' THEN (isodow(w.ts) > 5)::INT
    WHEN 'hour_sin' THEN sin(2 * pi() * hour(w.ts) / 24) WHEN 'hour_cos' THEN cos(2 * pi() * hour(w.ts) / 24)
    WHEN 'month_sin' THEN sin(2 * pi() * month(w.ts) / 12) WHEN 'month_cos' THEN cos(2 * pi() * month(w.ts) / 12)
    ELSE coalesce(nullif(base.value, 0), typical.value, 0)
END) AS feature_value, own.value IS NULL AS is_default
FROM wanted w
LEFT JOIN known_cells own USING (city, ts, feature)
LEFT JOIN typical ON typical.measure = split_part(w.feature, '_lag_', 1)
LEFT JOIN known_cells base ON base.city = w.city AND base.ts = w.ts AND base.feature = typical.measure
