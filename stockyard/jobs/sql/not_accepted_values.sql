SELECT DISTINCT status AS value_field FROM fetch_log WHERE status IN (404, 500)
