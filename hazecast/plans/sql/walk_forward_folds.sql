-- uses: fold_rows
SELECT city, fold, data_split, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM fold_rows GROUP BY ALL
