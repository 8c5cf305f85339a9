SELECT
    reading_id, city, ts,
    if(isnan(COLUMNS(* EXCLUDE (reading_id, city, ts))), NULL, COLUMNS(* EXCLUDE (reading_id, city, ts)))
FROM readings
