-- uses: clean_readings, bands
WITH schemes AS (
    SELECT 'six' AS scheme, band, greatest(above, -1) AS above, least(up_to, 501) AS up_to FROM bands
    UNION ALL
    SELECT 'four', band, above, if(above = 150, 'inf'::DOUBLE, up_to) FROM bands WHERE above <= 150
), cities AS (
    SELECT city, count(aqi) AS n_valid, unnest((SELECT list(schemes) FROM schemes), recursive := true)
    FROM clean_readings GROUP BY city
)
SELECT c.city, scheme, band, count(aqi) AS n, 100 * n / nullif(n_valid, 0) AS pct
FROM cities c LEFT JOIN clean_readings r ON r.city = c.city AND aqi > above AND aqi <= up_to
GROUP BY c.city, scheme, band, n_valid
