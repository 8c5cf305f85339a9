-- uses: repaired_cells
SELECT
    city, measure, count(*) AS n_rows, count(observed) AS n_observed,
    count(carried) - count(observed) AS n_carried, count(filled) - count(carried) AS n_median,
    count(*) - count(filled) AS n_left_null, count(*) FILTER (is_clipped) AS n_clipped,
    100 * avg(is_imputed) AS imputed_pct, 100 * avg(is_long_gap) AS long_gap_pct
FROM repaired_cells
GROUP BY city, measure
