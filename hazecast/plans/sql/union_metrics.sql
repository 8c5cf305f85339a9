WITH files AS (
    SELECT run_date, model_family, [
        [
            nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF regexp_matches(line, '\S')
    ] AS lines
    FROM metric_files
), records AS (
    SELECT run_date, model_family, record_no::INT AS record_no, [
        lines[record_no + 1][list_position([lower(title) FOR title IN lines[1]], name)]
        FOR name IN [
            'model', 'horizon_h', 'best_params', 'train_rmse', 'train_mae', 'train_r2', 'val_rmse', 'val_mae', 'val_r2',
            'test_rmse', 'test_mae', 'test_r2', 'n_train', 'n_val', 'n_test', 'test_rmse_delta', 'test_r2_delta'
        ]
    ] AS texts,
    [if(isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) FOR text IN texts] AS reals,
    [if(regexp_full_match(trim(text), '[+-]?\d+'), try_cast(text AS BIGINT), NULL) FOR text IN texts] AS wholes
    FROM (SELECT *, unnest(range(1, len(lines))) AS record_no FROM files)
)
SELECT
    run_date, model_family, record_no, texts[1] AS model, try_cast(wholes[2] AS INT) AS horizon_h, texts[3] AS best_params,
    reals[4] AS train_rmse, reals[5] AS train_mae, reals[6] AS train_r2,
    reals[7] AS val_rmse, reals[8] AS val_mae, reals[9] AS val_r2,
    reals[10] AS test_rmse, reals[11] AS test_mae, reals[12] AS test_r2,
    wholes[13] AS n_train, wholes[14] AS n_val, wholes[15] AS n_test,
    reals[16] AS test_rmse_delta, reals[17] AS test_r2_delta
FROM records
