-- uses: looked_up_cells as known_cells, model_outputs, bands
SELECT
    city, horizon_h, source, model_name, model_version, current_aqi, predicted_delta,
    round(o.forecast, 1) AS forecast, coalesce(band, 'Unknown') AS band
FROM model_outputs o
JOIN (SELECT DISTINCT city, source FROM online_lookup) USING (city)
LEFT JOIN bands ON round(o.forecast, 1) > above AND round(o.forecast, 1) <= up_to
