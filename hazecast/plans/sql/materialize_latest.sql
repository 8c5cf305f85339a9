-- uses: merge_history_live
SELECT city, ts, source, * EXCLUDE (city, ts, source)
FROM merge_history_live
WHERE ts BETWEEN TIMESTAMP '2025-02-16 16:30' AND TIMESTAMP '2025-02-16 20:30'
QUALIFY ts = max(ts) OVER (PARTITION BY city)
