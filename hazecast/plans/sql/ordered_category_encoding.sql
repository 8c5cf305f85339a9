-- uses: training_examples
WITH categories AS (
    SELECT
        city, ts, horizon_h, data_split, delta, unnest(range(5)) AS field,
        unnest([hour(ts), day(ts), month(ts), isodow(ts) - 1, (isodow(ts) > 5)::INT]) AS value
    FROM training_examples
), known AS (
    SELECT DISTINCT
        horizon_h, field, value, ts + to_hours(horizon_h) AS ts, count(*) OVER so_far AS n, sum(delta) OVER so_far AS total
    FROM categories WHERE data_split = 'train'
    WINDOW so_far AS (PARTITION BY horizon_h, field, value ORDER BY categories.ts)
), coded AS (
    SELECT
        city, categories.ts, horizon_h, data_split,
        list(coalesce(n, 0) ORDER BY field) AS peers, list(coalesce(total / (n + 1), 0) ORDER BY field) AS codes
    FROM categories ASOF LEFT JOIN known USING (horizon_h, field, value, ts) GROUP BY ALL
)
SELECT
    city, ts, horizon_h, data_split, peers[1] AS hour_n, codes[1] AS hour_code, peers[2] AS day_n, codes[2] AS day_code,
    peers[3] AS month_n, codes[3] AS month_code, peers[4] AS day_of_week_n, codes[4] AS day_of_week_code,
    peers[5] AS is_weekend_n, codes[5] AS is_weekend_code
FROM coded
