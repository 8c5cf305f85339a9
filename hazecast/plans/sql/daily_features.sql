-- uses: feature_table
SELECT
    *, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month, (isodow(ts) > 5)::INT AS is_weekend,
    sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
    lag(aqi, 1) OVER w AS aqi_lag_1d, lag(aqi, 3) OVER w AS aqi_lag_3d, lag(aqi, 7) OVER w AS aqi_lag_7d,
    avg(aqi) OVER (w ROWS 2 PRECEDING) AS aqi_rolling_3d, avg(aqi) OVER (w ROWS 6 PRECEDING) AS aqi_rolling_7d,
    aqi - aqi_lag_1d AS aqi_change_1d,
    lead(aqi, 1) OVER w AS aqi_t_plus_1d, aqi_t_plus_1d - aqi AS aqi_delta_1d,
    lead(aqi, 2) OVER w AS aqi_t_plus_2d, aqi_t_plus_2d - aqi AS aqi_delta_2d,
    lead(aqi, 3) OVER w AS aqi_t_plus_3d, aqi_t_plus_3d - aqi AS aqi_delta_3d
FROM (
    SELECT ts::DATE::TIMESTAMP AS ts, city, avg(COLUMNS('^(aqi|pm25|pm10|no2|o3|co|so2)$'))
    FROM feature_table GROUP BY 1, 2
)
WINDOW w AS (PARTITION BY city ORDER BY ts)
QUALIFY aqi_lag_7d IS NOT NULL
