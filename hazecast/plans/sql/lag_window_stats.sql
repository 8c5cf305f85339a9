-- uses: repair_series
SELECT
    city, ts, aqi,
    lags[1] AS aqi_lag_1, lags[2] AS aqi_lag_2, lags[3] AS aqi_lag_3, lags[4] AS aqi_lag_4, lags[5] AS aqi_lag_5,
    lags[6] AS aqi_lag_6, lags[7] AS aqi_lag_7, lags[8] AS aqi_lag_8, lags[9] AS aqi_lag_9, lags[10] AS aqi_lag_10,
    lags[11] AS aqi_lag_11, lags[12] AS aqi_lag_12, lags[13] AS aqi_lag_13, lags[14] AS aqi_lag_14,
    lags[15] AS aqi_lag_15, lags[16] AS aqi_lag_16, lags[17] AS aqi_lag_17, lags[18] AS aqi_lag_18,
    lags[19] AS aqi_lag_19, lags[20] AS aqi_lag_20, lags[21] AS aqi_lag_21, lags[22] AS aqi_lag_22,
    lags[23] AS aqi_lag_23, lags[24] AS aqi_lag_24,
    list_avg(lags[:3]) AS aqi_roll_mean_3, list_avg(lags[:6]) AS aqi_roll_mean_6,
    list_avg(lags[:12]) AS aqi_roll_mean_12, list_avg(lags) AS aqi_roll_mean_24,
    list_stddev_pop(lags[:3]) AS aqi_roll_std_3, list_stddev_pop(lags[:6]) AS aqi_roll_std_6,
    list_stddev_pop(lags[:12]) AS aqi_roll_std_12, list_stddev_pop(lags) AS aqi_roll_std_24,
    next_delta
FROM (
    SELECT city, ts, aqi, lead(aqi) OVER w - aqi AS next_delta,
        list_reverse(list(aqi) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)) AS lags
    FROM repair_series WINDOW w AS (PARTITION BY city ORDER BY ts)
)
WHERE aqi IS NOT NULL AND len(lags) = 24
