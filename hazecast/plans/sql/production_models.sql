WITH candidates AS (
    SELECT *, regexp_extract(model_name, '\d+')::INT AS horizon_h, split_part(model_name, '_', 1) AS model_family
    FROM model_versions
    WHERE current_stage = 'Production' AND regexp_full_match(model_name, '(boostcat|boost|forest|ridge)_(1|6|12|24|48|72)h')
), winning AS (
    SELECT model_name FROM candidates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY horizon_h
        ORDER BY creation_timestamp DESC, list_position(['boostcat', 'boost', 'forest', 'ridge'], model_family)
    )
)
SELECT horizon_h, model_family, model_name, model_version, run_id, test_rmse, test_r2, len(features)::INT AS n_features
FROM candidates SEMI JOIN winning USING (model_name) LEFT JOIN model_artifacts USING (run_id)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC) = 1
