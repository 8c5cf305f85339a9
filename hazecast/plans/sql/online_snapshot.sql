-- uses: live_cells
SELECT city, feature AS field_name, arg_max(value, ts) AS field_value, max(ts) AS value_ts
FROM live_cells WHERE value IS NOT NULL GROUP BY city, feature
UNION ALL
SELECT city, '_timestamp', epoch(max(ts)), max(ts) FROM live_rows GROUP BY city
