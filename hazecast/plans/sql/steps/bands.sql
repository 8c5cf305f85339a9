SELECT band, above::DOUBLE AS above, up_to::DOUBLE AS up_to
FROM (VALUES
    ('Good', '-inf', '50'), ('Moderate', '50', '100'), ('Unhealthy for Sensitive', '100', '150'),
    ('Unhealthy', '150', '200'), ('Very Unhealthy', '200', '300'), ('Hazardous', '300', 'inf')
) AS b(band, above, up_to)
