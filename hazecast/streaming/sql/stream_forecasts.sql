-- uses: latest_live_cells as known_cells, model_outputs, bands
SELECT
    city, horizon_h, ts, model_name, current_aqi, predicted_delta, round(o.forecast, 1) AS forecast,
    coalesce(band, 'Unknown') AS band, coalesce(round(o.forecast, 1) >= 150, false) AS is_alert
FROM model_outputs o
LEFT JOIN bands ON round(o.forecast, 1) > above AND round(o.forecast, 1) <= up_to
