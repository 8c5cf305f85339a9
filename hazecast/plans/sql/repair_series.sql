-- uses: repaired_cells
SELECT * EXCLUDE (is_imputed, is_long_gap), is_imputed, is_long_gap
FROM (SELECT city, ts, is_imputed, is_long_gap, measure, if(is_clipped, 0, filled) AS value FROM repaired_cells)
PIVOT (max(value) FOR measure IN (
    'aqi', 'pm25', 'pm10', 'no2', 'o3', 'co', 'so2',
    'temperature', 'humidity', 'precipitation', 'wind_speed', 'pressure', 'cloud_cover'
))
