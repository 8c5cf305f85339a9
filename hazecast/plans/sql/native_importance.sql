WITH splits AS (
    SELECT run_id, unnest(nodes, recursive := true) FROM model_artifacts
), gains AS (
    SELECT run_id, feature, count(node_no) AS n_splits, coalesce(sum(gain), 0) AS gain
    FROM (SELECT run_id, unnest(features) AS feature FROM model_artifacts WHERE len(nodes) > 0)
    LEFT JOIN splits USING (run_id, feature) GROUP BY run_id, feature
), shares AS (
    SELECT *, coalesce(gain / nullif(sum(gain) OVER (PARTITION BY run_id), 0), 0) AS importance FROM gains
)
SELECT
    model_name, model_version, feature, n_splits, importance,
    (row_number() OVER (PARTITION BY run_id ORDER BY round(importance, 9) DESC, feature))::INT AS importance_rank
FROM shares JOIN model_versions USING (run_id)
