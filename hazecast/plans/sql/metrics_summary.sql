-- uses: regression_metrics
SELECT
    model_family, horizon_h, train_rmse, train_mae, train_r2, val_rmse, val_mae, val_r2, test_rmse, test_mae, test_r2,
    coalesce(train_n, 0) AS n_train, coalesce(val_n, 0) AS n_val, coalesce(test_n, 0) AS n_test,
    val_rmse - train_rmse AS gap,
    CASE WHEN abs(gap) < 5 THEN 'good' WHEN gap > 15 THEN 'overfit' WHEN gap IS NOT NULL THEN 'mild' END AS verdict,
    avg(test_rmse) OVER (PARTITION BY model_family) AS family_test_rmse,
    avg(test_r2) OVER (PARTITION BY model_family) AS family_test_r2
FROM (SELECT * FROM regression_metrics WHERE metric_scale = 'absolute' AND data_split IN ('train', 'val', 'test'))
PIVOT (max(rmse) AS rmse, max(mae) AS mae, max(r2) AS r2, max(n) AS n FOR data_split IN ('train', 'val', 'test'))
