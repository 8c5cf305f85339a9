-- uses: forecast_timeline
SELECT *, CASE band
    WHEN 'Unhealthy for Sensitive' THEN 'Children, seniors and heart or lung patients should take it easy.'
    WHEN 'Unhealthy' THEN 'Keep time outside short and move exercise indoors.'
    WHEN 'Very Unhealthy' THEN 'Go out only if you must, and wear a well-fitting particle mask.'
    WHEN 'Hazardous' THEN 'Remain inside with windows shut and filter the air if you can.'
END AS advice
FROM forecast_timeline
WHERE aqi > 150 OR (aqi = 150 AND horizon_h > 0)
