-- Reads `bodies`, which has a feed and a payload, and gives a row for each position with a valid time.
WITH arrays AS (
    SELECT * EXCLUDE (payload), list_transform(
        ['time', 'us_aqi', 'pm2_5', 'pm10', 'nitrogen_dioxide', 'ozone', 'carbon_monoxide', 'sulphur_dioxide',
         'ammonia', 'temperature_2m', 'relative_humidity_2m', 'precipitation', 'wind_speed_10m',
         'surface_pressure', 'cloud_cover'],
        lambda variable: json_extract(try_cast(payload AS JSON), '$.hourly.' || variable) ->> '$[*]'
    ) AS hourly
    FROM bodies
), cells AS (
    SELECT * EXCLUDE (hourly), unnest(range(len(hourly[1])))::INT AS pos, unnest(hourly[1]) AS time_text,
        unnest(list_transform(hourly[1], lambda t, i: list_transform(hourly[2:], lambda texts: texts[i]))) AS texts
    FROM arrays
), parsed AS (
    SELECT * EXCLUDE (time_text, texts),
        try_cast(regexp_extract(time_text, '^(\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?)(Z|[+-]\d\d:\d\d)?$', 1) AS TIMESTAMP) AS ts,
        list_transform(texts, lambda text, i: if(
            (i <= 8) = (feed = 'air_quality') AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL
        )) AS v
    FROM cells
)
SELECT * EXCLUDE (v),
    v[1] AS aqi, v[2] AS pm25, v[3] AS pm10, v[4] AS no2, v[5] AS o3, v[6] AS co, v[7] AS so2, v[8] AS nh3,
    v[9] AS temperature, v[10] AS humidity, v[11] AS precipitation, v[12] AS wind_speed, v[13] AS pressure,
    v[14] AS cloud_cover
FROM parsed
WHERE ts IS NOT NULL
