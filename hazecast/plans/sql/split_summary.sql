-- uses: training_examples
SELECT
    city, horizon_h, data_split, count(*) AS n, count(*) FILTER (is_complete) AS n_complete,
    min(ts) AS first_ts, max(ts) AS last_ts, avg(delta) AS delta_mean, stddev_samp(delta) AS delta_std
FROM training_examples GROUP BY ALL
