-- uses: training_examples
SELECT city, ts, horizon_h, age, raw / avg(raw) OVER (PARTITION BY city, horizon_h) AS weight
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY city, horizon_h ORDER BY ts DESC) - 1 AS age,
        pow(0.5, age / (0.4 * count(*) OVER (PARTITION BY city, horizon_h))) AS raw
    FROM training_examples WHERE data_split = 'train'
)
