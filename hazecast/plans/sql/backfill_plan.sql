SELECT
    city, (n + 1)::INT AS chunk_no, latitude, longitude,
    DATE '2025-02-10' - 730 + 30 * n::INT AS start_date,
    least(start_date + 29, DATE '2025-02-10') AS end_date
FROM (SELECT *, unnest(range(25)) AS n FROM locations)
