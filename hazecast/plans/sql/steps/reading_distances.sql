SELECT
    city, ts, count(*) AS n_copies, lag(ts) OVER (PARTITION BY city ORDER BY ts) AS previous_ts,
    (epoch_us(ts) - epoch_us(previous_ts)) / 3600000000 AS gap_hours
FROM readings
GROUP BY city, ts
