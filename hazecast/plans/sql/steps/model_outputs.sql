-- uses: model_inputs
WITH RECURSIVE stored AS (
    SELECT * FROM production_models LEFT JOIN model_artifacts USING (run_id)
), tree_nodes AS (
    SELECT horizon_h, unnest(nodes, recursive := true) FROM stored
), cases AS (
    SELECT
        city, ts, coalesce(nullif(max(value) FILTER (feature = 'aqi'), 0), 69) AS current_aqi,
        unnest((SELECT list(horizon_h) FROM stored)) AS horizon_h
    FROM known_cells GROUP BY city, ts
), visited AS (
    SELECT city, ts, horizon_h, tree_no, node_no FROM cases JOIN tree_nodes USING (horizon_h) WHERE node_no = 0
    UNION ALL
    SELECT city, ts, horizon_h, tree_no, if(feature_value <= threshold, left_no, right_no)
    FROM visited JOIN tree_nodes USING (horizon_h, tree_no, node_no) JOIN model_inputs USING (city, ts, horizon_h, feature)
), sums AS (
    SELECT city, ts, horizon_h, sum(leaf_value) AS total
    FROM visited JOIN tree_nodes USING (horizon_h, tree_no, node_no) GROUP BY ALL
    UNION ALL
    SELECT city, ts, horizon_h, sum(weight * (feature_value - center) / spread)
    FROM model_inputs JOIN (SELECT horizon_h, unnest(terms, recursive := true) FROM stored) USING (horizon_h, feature)
    GROUP BY ALL
)
SELECT
    city, ts, horizon_h, model_name, model_version, current_aqi, intercept + total AS predicted_delta,
    if(
        abs(predicted_delta) <= 130,
        least(greatest(current_aqi + sign(predicted_delta) * least(abs(predicted_delta), largest), 0), 500), NULL
    ) AS forecast
FROM cases
JOIN stored USING (horizon_h)
JOIN (VALUES (1, 15), (6, 30), (12, 50), (24, 70), (48, 90), (72, 100)) AS limits(horizon_h, largest) USING (horizon_h)
LEFT JOIN sums USING (city, ts, horizon_h)
