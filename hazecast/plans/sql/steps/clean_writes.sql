SELECT DISTINCT
    city, ts, write_id, written_at,
    if(isnan(COLUMNS(* EXCLUDE (write_id, city, ts, written_at))), NULL, COLUMNS(* EXCLUDE (write_id, city, ts, written_at)))
FROM live_readings
