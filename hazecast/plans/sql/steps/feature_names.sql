SELECT unnest(flatten([
    ['aqi'], pollutants, weather,
    ['hour', 'day', 'month', 'day_of_week', 'is_weekend', 'hour_sin', 'hour_cos', 'month_sin', 'month_cos'],
    ['aqi_lag_' || n || 'h' FOR n IN [1, 3, 6, 12, 24, 48, 72]],
    ['aqi_rolling_' || n || 'h' FOR n IN [3, 6, 24, 48, 72]],
    ['aqi_change_1h', 'aqi_change_3h'],
    flatten([[m || '_lag_' || n || 'h' FOR n IN [1, 3, 6, 24]] FOR m IN pollutants]),
    flatten([[m || '_lag_' || n || 'h' FOR n IN [1, 6, 12, 24]] FOR m IN weather]),
    flatten([[m || '_change_' || n || 'h' FOR n IN [1, 6]] FOR m IN weather])
])) AS feature
FROM (SELECT
    ['pm25', 'pm10', 'no2', 'o3', 'co', 'so2'] AS pollutants,
    ['temperature', 'humidity', 'precipitation', 'wind_speed', 'pressure', 'cloud_cover'] AS weather
)
