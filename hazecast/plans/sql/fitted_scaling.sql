-- uses: feature_names, split_rows
WITH cells AS (
    SELECT feature, data_split, value FROM feature_cells JOIN split_rows USING (city, ts)
), fills AS (
    SELECT feature, count(data_split) - count(value) AS n_null, median(value) AS fill_value
    FROM feature_names LEFT JOIN (SELECT * FROM cells WHERE data_split = 'train') USING (feature) GROUP BY feature
), filled AS (
    SELECT *, if(fill_value IS NULL, NULL, coalesce(value, fill_value)) AS x, if(data_split = 'train', x, NULL) AS train_x
    FROM fills LEFT JOIN cells USING (feature)
)
SELECT
    feature, n_null, fill_value, favg(train_x) AS center, if(min(train_x) = max(train_x), 1, stddev_pop(train_x)) AS spread,
    (favg(x) FILTER (data_split = 'val') - center) / spread AS val_mean,
    (favg(x) FILTER (data_split = 'test') - center) / spread AS test_mean
FROM filled GROUP BY feature, n_null, fill_value
