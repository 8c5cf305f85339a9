-- uses: feature_table
SELECT *, NOT regexp_matches(feature, '^(is_imputed|is_long_gap|aqi_t_plus|aqi_delta)') AS is_feature
FROM (SELECT city, ts, COLUMNS(* EXCLUDE (city, ts))::DOUBLE FROM feature_table)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (city, ts))))
