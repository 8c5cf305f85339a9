-- uses: training_examples
SELECT
    horizon_h, label_kind, count(*) AS n, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, max(value) AS max_value,
    if(label_kind = 'delta', quantile_cont(abs(value), 0.5), NULL) AS abs_median,
    if(label_kind = 'delta', quantile_cont(abs(value), 0.95), NULL) AS abs_p95
FROM training_examples UNPIVOT (value FOR label_kind IN (actual AS absolute, delta))
GROUP BY horizon_h, label_kind
