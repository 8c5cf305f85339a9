-- uses: union_metrics
SELECT
    run_date, horizon_h, model_family,
    if(model_family = 'sequence', 'sequence_multihorizon', model_family || '_' || horizon_h || 'h') AS model_name,
    model, test_rmse, test_mae, test_r2, count(*) OVER (PARTITION BY run_date, horizon_h) AS n_candidates
FROM union_metrics WHERE horizon_h IS NOT NULL AND test_rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, horizon_h ORDER BY test_rmse, model_family, record_no) = 1
