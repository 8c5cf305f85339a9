-- uses: upsert_live as live_rows, live_feature_table
SELECT *
FROM (SELECT city, ts, COLUMNS(* EXCLUDE (city, ts))::DOUBLE FROM live_feature_table)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (city, ts))))
