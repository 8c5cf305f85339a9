SELECT city, field_name, if(
    regexp_matches(trim(field_value), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AND isfinite(try_cast(field_value AS DOUBLE)),
    try_cast(field_value AS DOUBLE), NULL
) AS number
FROM online_fields
