-- uses: champion_per_horizon
WITH winners AS (
    SELECT * FROM champion_per_horizon WHERE run_date = (SELECT max(run_date) FROM metric_files)
), promoted AS (
    SELECT coalesce(
        arg_max(run_id, model_version) FILTER (current_stage IN ('None', 'Staging')), arg_max(run_id, model_version)
    )
    FROM model_versions SEMI JOIN winners USING (model_name) GROUP BY model_name
), rivals AS (
    SELECT family || '_' || horizon_h || 'h'
    FROM (SELECT *, unnest(['boostcat', 'boost', 'forest', 'ridge']) AS family FROM winners)
    WHERE family <> model_family
)
SELECT run_id, model_name, model_version, current_stage AS old_stage, CASE
    WHEN run_id IN (FROM promoted) THEN 'Production'
    WHEN current_stage = 'Production' AND model_name IN (SELECT model_name FROM winners UNION FROM rivals) THEN 'Archived'
    ELSE current_stage
END AS new_stage
FROM model_versions
