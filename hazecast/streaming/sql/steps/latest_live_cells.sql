-- uses: live_cells
SELECT city, ts, feature, value FROM live_cells
QUALIFY ts = max(ts) OVER (PARTITION BY city) AND value IS NOT NULL
