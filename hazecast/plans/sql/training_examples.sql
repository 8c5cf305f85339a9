-- uses: batch_features, split_rows
SELECT * FROM (
    SELECT
        city, ts, unnest([1, 6, 12, 24, 48, 72]) AS horizon_h, data_split, aqi,
        unnest(aqi_t_plus_1_6_12_24_48_72h) AS actual, unnest(aqi_delta_1_6_12_24_48_72h) AS delta, is_complete
    FROM batch_features JOIN split_rows USING (city, ts)
)
WHERE delta IS NOT NULL
