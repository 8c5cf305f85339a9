-- uses: judged_forecasts
SELECT
    model_family, horizon_h, data_split, metric_scale, count(*) AS n,
    sqrt(avg((guess - truth) ** 2)) AS rmse, avg(abs(guess - truth)) AS mae,
    if(min(truth) < max(truth), 1 - avg((guess - truth) ** 2) / var_pop(truth), NULL) AS r2
FROM (
    SELECT *, 'absolute' AS metric_scale, actual AS truth, forecast AS guess FROM judged_forecasts
    UNION ALL
    SELECT *, 'delta', actual - aqi_now, predicted_delta FROM judged_forecasts
)
GROUP BY model_family, horizon_h, data_split, metric_scale
