-- uses: present_feature_cells as known_cells, model_outputs
SELECT o.city, o.ts, horizon_h, model_name, predicted_delta, forecast, later.aqi AS actual
FROM model_outputs o
LEFT JOIN repair_series later ON later.city = o.city AND later.ts = o.ts + to_hours(horizon_h)
WHERE predicted_delta IS NOT NULL
